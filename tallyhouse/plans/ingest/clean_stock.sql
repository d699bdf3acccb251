SELECT $year_first(snapshot_on) AS snapshot_on, sku, $integer(balance) AS balance, $integer(balance) = 0 AS stockout,
       count(*) OVER () AS source_rows
FROM erp_stock
