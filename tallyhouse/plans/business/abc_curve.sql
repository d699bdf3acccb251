WITH curve AS (
    SELECT sku, revenue, row_number() OVER ranked AS revenue_rank, sum(revenue) OVER ranked AS so_far,
           nullif(sum(revenue) OVER (), 0) AS total
    FROM (SELECT sku, sum(revenue) AS revenue FROM sales_fact GROUP BY sku)
    WINDOW ranked AS (ORDER BY revenue DESC NULLS LAST, sku)
)
SELECT sku, revenue, revenue_rank, so_far / total AS running_share,
       CASE WHEN (100 * so_far - 80 * total) * sign(total) <= 0 THEN 'A'
            WHEN (100 * so_far - 95 * total) * sign(total) <= 0 THEN 'B' ELSE 'C' END AS abc_class
FROM curve
