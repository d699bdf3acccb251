SELECT order_year, order_month,
       coalesce(sum(CASE WHEN returned = false THEN revenue END), 0) AS gross_sold,
       coalesce(sum(CASE WHEN returned = true THEN revenue END), 0) AS returned_value,
       coalesce(sum(CASE WHEN returned IS NULL THEN revenue END), 0) AS unclassified,
       gross_sold + returned_value + unclassified AS net_revenue
FROM sales_fact
GROUP BY order_year, order_month
