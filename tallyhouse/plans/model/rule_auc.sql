WITH filled AS (
    SELECT rule_name, bought_7d, coalesce(score, median(score) OVER (PARTITION BY rule_name)) AS score FROM rule_scores
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY rule_name ORDER BY score)
              + (count(*) OVER (PARTITION BY rule_name, score) - 1) / 2 AS mean_rank
    FROM filled
)
SELECT rule_name, count(*) FILTER (bought_7d = 1) AS positives, count(*) FILTER (bought_7d = 0) AS negatives,
       (sum(mean_rank) FILTER (bought_7d = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest(['recency', 'value', 'delay']) AS rule_name) LEFT JOIN ranked USING (rule_name)
GROUP BY rule_name
