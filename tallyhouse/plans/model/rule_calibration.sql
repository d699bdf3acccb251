SELECT band, count(*) AS customers, count(*) FILTER (bought_7d = 1) AS buyers, buyers / customers AS purchase_rate,
       avg(score) AS mean_score
FROM training_set JOIN stand_in_bands USING (as_of, customer_id)
GROUP BY band
