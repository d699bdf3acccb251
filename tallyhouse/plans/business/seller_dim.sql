SELECT seller_id, seller_name, territory, monthly_target, left_on IS NULL AS active
FROM clean_sellers
