WITH keyed AS (
    SELECT 'erp_order_items' AS table_name, [order_id, sku] AS key, to_json(t) AS content FROM erp_order_items AS t
    UNION ALL SELECT 'erp_payments', [payment_id], to_json(t) FROM erp_payments AS t
    UNION ALL SELECT 'erp_stock', [snapshot_on, sku], to_json(t) FROM erp_stock AS t
    UNION ALL SELECT 'crm_visits', [visit_id], to_json(t) FROM crm_visits AS t
    UNION ALL SELECT 'call_outcomes', [customer_id::VARCHAR, recorded_at::VARCHAR], to_json(t) FROM call_outcomes AS t
), per_key AS (
    SELECT table_name, list_count(key) = length(key) AS whole, count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed GROUP BY table_name, key
)
SELECT table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(copies) FILTER (NOT whole), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys, total_rows - null_key_rows - distinct_keys AS surplus_rows,
       count(*) FILTER (whole AND variants > 1) AS conflicting_keys, surplus_rows = 0 AS passed
FROM (SELECT unnest(['erp_order_items', 'erp_payments', 'erp_stock', 'crm_visits', 'call_outcomes']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
