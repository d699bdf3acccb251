WITH used AS (
    SELECT 'erp_order_items' AS child_table, 'order_id' AS child_column, order_id AS id FROM erp_order_items
    UNION ALL SELECT 'erp_order_items', 'sku', sku FROM erp_order_items
    UNION ALL SELECT 'erp_payments', 'order_id', order_id FROM erp_payments
    UNION ALL SELECT 'erp_stock', 'sku', sku FROM erp_stock
    UNION ALL SELECT 'call_outcomes', 'customer_id', CAST(customer_id AS VARCHAR) FROM call_outcomes
    UNION ALL SELECT 'erp_orders', 'customer_id', customer_id FROM erp_orders
    UNION ALL SELECT 'erp_orders', 'seller_id', seller_id FROM erp_orders
    UNION ALL SELECT 'crm_assignments', 'customer_id', customer_id FROM crm_assignments
    UNION ALL SELECT 'crm_assignments', 'seller_id', seller_id FROM crm_assignments
    UNION ALL SELECT 'crm_opportunities', 'customer_id', customer_id FROM crm_opportunities
    UNION ALL SELECT 'crm_opportunities', 'seller_id', seller_id FROM crm_opportunities
    UNION ALL SELECT 'crm_visits', 'customer_id', customer_id FROM crm_visits
    UNION ALL SELECT 'crm_visits', 'seller_id', seller_id FROM crm_visits
), known AS (
    SELECT 'order_id' AS child_column, order_id AS id, true AS found FROM erp_orders
    UNION ALL SELECT 'sku', sku, true FROM erp_products
    UNION ALL SELECT 'seller_id', seller_id, true FROM crm_sellers
    UNION ALL SELECT 'customer_id', customer_id, true FROM clean_customers
)
SELECT child_table, child_column, count(*) AS total_rows, count(*) - count(id) AS null_keys,
       count(id) FILTER (found IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (found IS NULL) AS orphan_values
FROM used LEFT JOIN known USING (child_column, id)
GROUP BY ALL
