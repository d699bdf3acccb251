SELECT grouping(order_year) = 1 AS all_years, grouping(segment) = 1 AS all_segments, grouping(city) = 1 AS all_cities,
       order_year, segment, city, sum(revenue) AS revenue, sum(margin) AS margin,
       count(DISTINCT order_id) AS order_count, sum(revenue) / count(DISTINCT order_id) AS avg_ticket,
       sum(margin) / nullif(sum(revenue), 0) AS margin_pct
FROM sales_fact
GROUP BY CUBE (order_year, segment, city)
HAVING count(*) > 0
