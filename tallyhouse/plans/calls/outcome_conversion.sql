SELECT *, $rounded(customers_sold, customers_called, 4) AS conversion_rate
FROM (SELECT count(*) AS customers_called, count(*) FILTER (status = 'sold') AS customers_sold FROM latest_outcome)
