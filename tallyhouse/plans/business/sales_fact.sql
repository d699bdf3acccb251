SELECT item_id, order_id, customer_id, seller_id, sku, ordered_on, order_year, order_month, channel, legal_name,
       segment, city, category, brand, scent_family, quantity, unit_price, gross_value AS revenue,
       TRY_CAST(quantity * CAST(unit_cost AS DECIMAL(28,2)) AS DECIMAL(18,2)) AS cost,
       TRY_CAST(CAST(gross_value AS DECIMAL(28,2)) - cost AS DECIMAL(18,2)) AS margin, returned
FROM clean_order_items
JOIN clean_orders USING (order_id)
JOIN clean_products USING (sku)
JOIN clean_customers USING (customer_id)
WHERE NOT cancelled
