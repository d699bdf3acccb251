SELECT CAST(row_number() OVER (ORDER BY monthly_value DESC NULLS LAST, customer_id) AS INT) AS loss_rank,
       customer_id, legal_name, segment, city, days_since_order, monthly_value
FROM customers_at_risk
QUALIFY loss_rank <= 50
