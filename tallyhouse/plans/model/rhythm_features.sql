SELECT customer_id, mean_gap_days, gap_stddev_days, relative_delay, orders_90d
FROM customer_features
