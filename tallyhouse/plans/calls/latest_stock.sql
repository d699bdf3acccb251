SELECT DISTINCT ON (sku) sku, snapshot_on, balance, stockout
FROM clean_stock
WHERE sku IS NOT NULL
ORDER BY snapshot_on DESC NULLS LAST, balance NULLS LAST
