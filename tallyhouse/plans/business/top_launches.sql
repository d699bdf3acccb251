SELECT CAST(row_number() OVER (ORDER BY launch_weight DESC NULLS LAST, sku) AS INT) AS weight_rank,
       sku, description, brand, launch_revenue, total_revenue, launch_weight
FROM launch_effect
QUALIFY weight_rank <= 50
