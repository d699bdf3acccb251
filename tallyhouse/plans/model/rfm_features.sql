SELECT customer_id, recency_days, order_count, total_value, avg_ticket, total_margin, margin_pct
FROM customer_features
