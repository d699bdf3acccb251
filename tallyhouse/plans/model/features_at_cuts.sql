WITH cuts AS (
    SELECT unnest([DATE '2026-08-01', DATE '2026-08-31']) AS as_of UNION SELECT queue_date FROM call_outcomes
), known AS (
    SELECT as_of, f.*, launched_on FROM sales_fact AS f JOIN product_dim USING (sku) JOIN cuts ON ordered_on < as_of
), purchases AS (
    SELECT as_of, customer_id, CAST(as_of - max(ordered_on) AS INT) AS recency_days,
           count(DISTINCT order_id) AS order_count, CAST(sum(revenue) AS DOUBLE) AS total_value,
           CAST(sum(margin) AS DOUBLE) AS total_margin,
           (max(ordered_on) - min(ordered_on)) / nullif(order_count - 1, 0) AS mean_gap_days,
           count(DISTINCT order_id) FILTER (ordered_on >= as_of - 90) AS orders_90d, count(DISTINCT sku) AS sku_count,
           count(DISTINCT category) AS category_count, count(DISTINCT brand) AS brand_count,
           CAST(count(*) FILTER (launched_on BETWEEN as_of - 120 AND as_of - 1) > 0 AS INT) AS bought_launch
    FROM known GROUP BY as_of, customer_id
), gaps AS (
    SELECT as_of, customer_id, stddev_samp(gap) AS gap_stddev_days
    FROM (
        SELECT *, ordered_on - lag(ordered_on) OVER (PARTITION BY as_of, customer_id ORDER BY ordered_on) AS gap
        FROM (SELECT DISTINCT as_of, customer_id, ordered_on FROM known)
    ) GROUP BY ALL
), brands AS (
    SELECT as_of, customer_id, CAST(max(spent) AS DOUBLE) AS top_brand_value
    FROM (SELECT as_of, customer_id, brand, sum(revenue) AS spent FROM known GROUP BY ALL) GROUP BY ALL
), deals AS (
    SELECT as_of, customer_id, count(*) AS deal_count, count(*) FILTER (won) AS won_deals,
           count(*) FILTER (won = false AND lost = false) AS open_deals
    FROM clean_opportunities JOIN cuts ON opened_on < as_of GROUP BY ALL
), trips AS (
    SELECT as_of, customer_id, count(*) AS trip_count, count(*) FILTER (visited_on >= as_of - 90) AS recent_trips,
           count(*) FILTER (outcome = 'Order placed') AS fruitful_trips
    FROM clean_visits JOIN cuts ON visited_on < as_of GROUP BY ALL
)
SELECT customer_id, recency_days, order_count, total_value, total_value / order_count AS avg_ticket, total_margin,
       total_margin / nullif(total_value, 0) AS margin_pct, mean_gap_days, gap_stddev_days,
       CASE WHEN mean_gap_days > 0 THEN least(recency_days / mean_gap_days, 10) END AS relative_delay, orders_90d,
       coalesce(open_deals, 0) AS open_opps, coalesce(won_deals, 0) AS won_opps,
       coalesce(won_deals / deal_count, 0) AS win_rate, coalesce(recent_trips, 0) AS visits_90d,
       coalesce(fruitful_trips / trip_count, 0) AS visit_conversion, sku_count, category_count, brand_count,
       coalesce(top_brand_value / nullif(total_value, 0), 0) AS top_brand_share, bought_launch, as_of
FROM purchases
JOIN gaps USING (as_of, customer_id)
JOIN brands USING (as_of, customer_id)
LEFT JOIN deals USING (as_of, customer_id)
LEFT JOIN trips USING (as_of, customer_id)
