SELECT DATE '2026-08-31' AS as_of, contacts, sellers, mean_score, expected_revenue, hits, lift, base_rate,
       hits / nullif(contacts, 0) AS planned_conversion, calls_recorded, calls_sold, queue_worked, queue_sold
FROM (
    SELECT count(*) AS contacts, count(DISTINCT seller) AS sellers, avg(score) AS mean_score,
           sum(score * avg_ticket) AS expected_revenue
    FROM rule_call_queue
)
POSITIONAL JOIN (FROM rule_lift WHERE rule_name = 'frequency')
POSITIONAL JOIN (SELECT count(*) AS calls_recorded, count(*) FILTER (status = 'sold') AS calls_sold FROM call_outcomes)
POSITIONAL JOIN (
    SELECT CAST(coalesce(sum(worked), 0) AS BIGINT) AS queue_worked,
           CAST(coalesce(sum(sold), 0) AS BIGINT) AS queue_sold
    FROM outcome_progress
)
