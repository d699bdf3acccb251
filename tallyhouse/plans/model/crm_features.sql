SELECT customer_id, open_opps, won_opps, win_rate, visits_90d, visit_conversion
FROM customer_features
