SELECT segment, channel, category, sum(revenue) AS revenue, sum(margin) AS margin,
       count(DISTINCT order_id) AS order_count, sum(revenue) / count(DISTINCT order_id) AS avg_ticket,
       sum(margin) / nullif(sum(revenue), 0) AS margin_pct
FROM sales_fact
WHERE order_month IN (4, 6, 10)
GROUP BY segment, channel, category
