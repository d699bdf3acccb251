SELECT *, ['cold', 'warm', 'hot', 'very_hot'][
           CAST(greatest(ceil(4 * (score_rank - 1) / greatest(population - 1, 1)), 1) AS INT)] AS band
FROM (
    SELECT as_of, customer_id, order_count / (order_count + 100) AS score,
           row_number() OVER (PARTITION BY as_of ORDER BY order_count, customer_id) AS score_rank,
           count(*) OVER (PARTITION BY as_of) AS population
    FROM features_at_cuts
)
