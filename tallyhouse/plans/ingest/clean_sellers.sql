SELECT seller_id, seller_name, territory, state, $year_first(hired_on) AS hired_on, $year_first(left_on) AS left_on,
       $money(monthly_target) AS monthly_target, count(*) OVER () AS source_rows
FROM crm_sellers
