SELECT opportunity_id, customer_id, seller_id, origin, $year_first(opened_on) AS opened_on, stage,
       $integer(probability_pct) AS probability_pct, $money(estimated_value) AS estimated_value,
       $year_first(closed_on) AS closed_on, $integer(cycle_days) AS cycle_days, loss_reason,
       stage = 'Closed won' AS won, stage = 'Closed lost' AS lost, count(*) OVER () AS source_rows
FROM crm_opportunities
