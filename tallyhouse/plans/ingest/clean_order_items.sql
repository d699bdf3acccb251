SELECT item_id, order_id, sku, $integer(quantity) AS quantity, $integer(quantity) < 0 AS returned,
       abs(CAST($integer(quantity) AS BIGINT)) AS abs_quantity, $money(unit_price) AS unit_price,
       $percent(discount_pct) AS discount_pct, $money(gross_value) AS gross_value,
       coalesce(sku IN (SELECT sku FROM erp_products WHERE active = 'N'), false) AS discontinued,
       count(*) OVER () AS source_rows
FROM erp_order_items
