SELECT 'recency' AS rule_name, CAST(-recency_days AS DOUBLE) AS score, customer_id, bought_7d FROM training_set
UNION ALL SELECT 'value', total_value, customer_id, bought_7d FROM training_set
UNION ALL SELECT 'delay', relative_delay, customer_id, bought_7d FROM training_set
UNION ALL SELECT 'frequency', order_count, customer_id, bought_7d FROM training_set
