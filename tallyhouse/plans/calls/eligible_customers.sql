SELECT customer_id, assignment_id, started_on, seller_id, seller_name AS seller
FROM clean_assignments JOIN clean_sellers USING (seller_id)
WHERE is_current AND customer_id IN (SELECT customer_id FROM sales_fact WHERE ordered_on < DATE '2026-08-31')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY started_on DESC NULLS LAST, assignment_id) = 1
