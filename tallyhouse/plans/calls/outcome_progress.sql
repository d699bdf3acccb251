SELECT seller, count(*) AS in_queue, count(outcome_status) AS worked, count(*) FILTER (outcome_status = 'sold') AS sold,
       count(*) FILTER (outcome_status = 'thinking') AS thinking,
       count(*) FILTER (outcome_status = 'not_interested') AS not_interested,
       count(*) FILTER (outcome_status = 'no_answer') AS no_answer
FROM queue_with_outcomes
GROUP BY seller
