WITH mondays AS (
    SELECT DATE '2025-09-01' + 7 * CAST(unnest(range(52)) AS INT) AS as_of
), standing AS (
    SELECT as_of, customer_id, count(*) FILTER (ordered_on < as_of) AS earlier, bool_or(ordered_on >= as_of) AS bought
    FROM (SELECT DISTINCT customer_id, order_id, ordered_on FROM sales_fact) JOIN mondays ON ordered_on <= as_of + 6
    GROUP BY ALL HAVING earlier > 0
)
SELECT as_of, count(customer_id) AS customers, count(*) FILTER (bought) AS buyers,
       count(*) FILTER (place <= 200) AS picked, count(*) FILTER (place <= 200 AND bought) AS hits,
       buyers / nullif(customers, 0) AS base_rate, hits / nullif(picked, 0) / nullif(base_rate, 0) AS lift
FROM mondays
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY earlier DESC, customer_id) AS place FROM standing)
    USING (as_of)
GROUP BY as_of
