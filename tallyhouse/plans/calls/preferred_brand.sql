SELECT DISTINCT ON (customer_id) *
FROM (SELECT customer_id, brand, sum(revenue) AS brand_revenue FROM sales_fact GROUP BY ALL)
ORDER BY brand_revenue DESC NULLS LAST, brand NULLS LAST
