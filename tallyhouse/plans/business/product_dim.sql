SELECT sku, description, category, brand, scent_family, unit_cost, list_price, launched_on, NOT active AS discontinued
FROM clean_products
