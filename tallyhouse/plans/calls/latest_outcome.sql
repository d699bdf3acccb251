SELECT DISTINCT ON (customer_id) customer_id, status, note, recorded_at
FROM call_outcomes
WHERE customer_id IS NOT NULL
ORDER BY recorded_at DESC NULLS LAST, status NULLS LAST, note NULLS LAST
