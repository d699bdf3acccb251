SELECT customer_id, sku_count, category_count, brand_count, top_brand_share, bought_launch
FROM customer_features
