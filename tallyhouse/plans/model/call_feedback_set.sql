SELECT customer_id, as_of, status, CAST(status = 'sold' AS INT) AS sold, known.* EXCLUDE (customer_id, as_of)
FROM (
    SELECT DISTINCT ON (customer_id, queue_date) CAST(customer_id AS VARCHAR) AS customer_id, queue_date AS as_of, status
    FROM call_outcomes
    ORDER BY recorded_at DESC NULLS LAST, status NULLS LAST, note NULLS LAST
)
JOIN features_at_cuts AS known USING (customer_id, as_of)
WHERE status IN ('sold', 'thinking', 'not_interested', 'no_answer')
