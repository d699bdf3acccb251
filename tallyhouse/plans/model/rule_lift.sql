SELECT rule_name, count(*) FILTER (place <= 200) AS picked, count(*) FILTER (place <= 200 AND bought_7d = 1) AS hits,
       avg(bought_7d) AS base_rate, hits / nullif(picked, 0) / nullif(base_rate, 0) AS lift
FROM (SELECT unnest(['recency', 'value', 'delay', 'frequency']) AS rule_name)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY rule_name ORDER BY score DESC NULLS LAST, customer_id) AS place
    FROM rule_scores
) USING (rule_name)
GROUP BY rule_name
