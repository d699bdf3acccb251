WITH known AS (
    SELECT customer_id AS source_customer_id, customer_id, 'direct' AS resolution FROM clean_customers
    UNION ALL
    SELECT unnest(duplicate_ids), customer_id, 'merged' FROM clean_customers
)
SELECT order_id, o.customer_id AS source_customer_id, known.customer_id,
       coalesce(resolution, 'unknown') AS resolution, net_value
FROM clean_orders AS o LEFT JOIN known ON known.source_customer_id = o.customer_id
