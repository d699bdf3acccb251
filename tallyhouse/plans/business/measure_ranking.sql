SELECT chart,
       row_number() OVER (
           PARTITION BY chart
           ORDER BY CASE WHEN chart = 'thin_margins' THEN margin_pct END NULLS LAST,
                    CASE WHEN chart != 'thin_margins' THEN revenue END DESC NULLS LAST, label NULLS LAST
       ) AS label_rank,
       label, revenue, margin, order_count, avg_ticket, margin_pct
FROM (
    SELECT chart, CASE chart WHEN 'top_brands' THEN brand WHEN 'thin_margins' THEN category ELSE channel END AS label,
           sum(revenue) AS revenue, sum(margin) AS margin, count(DISTINCT order_id) AS order_count,
           CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket,
           CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_pct
    FROM sales_fact, (VALUES ('top_brands'), ('thin_margins'), ('channels')) AS charts (chart)
    GROUP BY ALL
)
QUALIFY chart != 'top_brands' OR label_rank <= 10
