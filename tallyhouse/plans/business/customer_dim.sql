SELECT customer_id, tax_id, legal_name, segment, city, state, registered_on,
       min(ordered_on) AS first_order_on, max(ordered_on) AS last_order_on, count(order_id) AS order_count,
       coalesce(sum(net_value), 0) AS revenue,
       CAST((SELECT max(ordered_on) FROM clean_orders) - max(ordered_on) AS INT) AS days_since_order
FROM clean_customers LEFT JOIN (FROM clean_orders WHERE NOT cancelled) USING (customer_id)
GROUP BY customer_id, tax_id, legal_name, segment, city, state, registered_on
