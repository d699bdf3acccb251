SELECT customer_id, seller, call_order, q.legal_name, q.city, band, days_since_order, monthly_value
FROM rule_call_queue AS q JOIN customers_at_risk USING (customer_id)
