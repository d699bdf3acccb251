SELECT *, status = 'Cancelled' AS cancelled,
       CASE WHEN status = 'Cancelled' THEN 0 ELSE total_value END AS net_value,
       CAST(year(ordered_on) AS INT) AS order_year, CAST(month(ordered_on) AS INT) AS order_month,
       count(*) OVER () AS source_rows
FROM (
    SELECT order_id, customer_id, seller_id, coalesce($year_first(ordered_on), $day_first(ordered_on)) AS ordered_on,
           channel, status, $money(total_value) AS total_value
    FROM erp_orders
)
