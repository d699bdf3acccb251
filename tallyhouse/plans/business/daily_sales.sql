SELECT calendar_date, CAST(year(calendar_date) AS INT) AS calendar_year,
       CAST(month(calendar_date) AS INT) AS calendar_month, monthname(calendar_date) AS month_name,
       CAST(quarter(calendar_date) AS INT) AS calendar_quarter, dayname(calendar_date) AS weekday_name,
       month(calendar_date) IN (4, 6, 10) AS is_peak, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(margin), 0) AS margin, count(DISTINCT order_id) AS order_count
FROM (
    SELECT CAST(unnest(generate_series(DATE '2024-09-01', DATE '2026-08-31', INTERVAL 1 DAY)) AS DATE)
        AS calendar_date
    UNION SELECT ordered_on FROM sales_fact
)
LEFT JOIN sales_fact ON ordered_on IS NOT DISTINCT FROM calendar_date
GROUP BY calendar_date
