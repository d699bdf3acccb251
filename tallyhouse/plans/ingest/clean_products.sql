SELECT sku, description, category, brand, scent_family, $money(list_price) AS list_price,
       $money(unit_cost) AS unit_cost, sales_unit, active = 'Y' AS active, $year_first(launched_on) AS launched_on,
       count(*) OVER () AS source_rows
FROM erp_products
