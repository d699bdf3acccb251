SELECT CASE WHEN cancelled THEN 'cancelled'
            WHEN cancelled IS NULL THEN 'no_status'
            WHEN resolution = 'merged' THEN 'merged_customer'
            WHEN resolution = 'unknown' THEN 'unknown_customer'
            WHEN line_count IS NULL THEN 'no_items'
            WHEN known_lines < line_count THEN 'unknown_product'
            WHEN coalesce(o.net_value, 0) <> coalesce(revenue, 0) THEN 'value_differs'
            ELSE 'reconciled' END AS cause,
       count(*) AS order_count, coalesce(sum(o.net_value), 0) AS order_value, coalesce(sum(revenue), 0) AS fact_revenue,
       order_value - fact_revenue AS difference
FROM clean_orders AS o
JOIN merged_customer_orders USING (order_id)
LEFT JOIN (SELECT order_id, sum(revenue) AS revenue FROM sales_fact GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS line_count, count(p.sku) AS known_lines
    FROM erp_order_items AS i LEFT JOIN erp_products AS p ON p.sku = i.sku GROUP BY ALL
) USING (order_id)
GROUP BY cause
