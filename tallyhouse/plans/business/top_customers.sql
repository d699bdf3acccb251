SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INT) AS revenue_rank, *
FROM (SELECT customer_id, legal_name, segment, city, sum(revenue) AS revenue FROM sales_fact GROUP BY ALL)
QUALIFY revenue_rank <= 20
