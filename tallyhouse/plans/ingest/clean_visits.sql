SELECT visit_id, customer_id, seller_id, $year_first(visited_on) AS visited_on, outcome,
       $integer(duration_min) AS duration_min, count(*) OVER () AS source_rows
FROM crm_visits
