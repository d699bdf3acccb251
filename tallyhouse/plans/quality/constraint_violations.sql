SELECT table_name, row_id, constraint_name
FROM (
    SELECT 'clean_customers' AS table_name, customer_id AS row_id, 'tax_id_length' AS constraint_name,
           length(tax_id) = 14 AS holds
    FROM clean_customers
    UNION ALL SELECT 'clean_customers', customer_id, 'registered_on_present', registered_on IS NOT NULL
    FROM clean_customers
    UNION ALL SELECT 'clean_orders', order_id, 'ordered_on_present', ordered_on IS NOT NULL FROM clean_orders
    UNION ALL SELECT 'clean_orders', order_id, 'cancelled_is_zero', NOT cancelled OR net_value = 0 FROM clean_orders
    UNION ALL SELECT 'clean_order_items', item_id, 'quantity_positive', abs_quantity > 0 FROM clean_order_items
)
WHERE NOT coalesce(holds, false)
