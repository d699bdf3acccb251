WITH shown AS (
    FROM sales_fact WHERE order_year = 2025 AND segment IN ('Boutique', 'Drugstore')
), labelled AS (
    SELECT 'month' AS tile, strftime(ordered_on, '%Y-%m-01') AS label, * FROM shown
    UNION ALL SELECT 'brand', brand, * FROM shown
    UNION ALL SELECT 'category', category, * FROM shown
    UNION ALL SELECT 'channel', channel, * FROM shown
)
SELECT *, revenue / nullif(order_count, 0) AS avg_ticket, margin / nullif(revenue, 0) AS margin_pct
FROM (
    SELECT tile, label, sum(revenue) AS revenue, sum(margin) AS margin, count(DISTINCT order_id) AS order_count
    FROM labelled GROUP BY ALL
    UNION ALL
    SELECT 'total', 'all', sum(revenue), sum(margin), count(DISTINCT order_id) FROM shown
)
