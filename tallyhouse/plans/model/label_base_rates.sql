SELECT *, buyers / nullif(customers, 0) AS base_rate
FROM (
    SELECT horizon_days, (SELECT count(*) FROM training_set) AS customers,
           (SELECT count(DISTINCT customer_id) FROM training_set JOIN sales_fact USING (customer_id)
            WHERE ordered_on BETWEEN as_of AND as_of + horizon_days - 1) AS buyers
    FROM (SELECT unnest([7, 30]) AS horizon_days)
)
