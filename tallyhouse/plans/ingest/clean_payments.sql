SELECT payment_id, order_id, pay_method, $integer(instalments) AS instalments, $money(amount) AS amount,
       $percent(fee_pct) AS fee_pct, $money(net_amount) AS net_amount, $year_first(due_on) AS due_on,
       $year_first(paid_on) AS paid_on, payment_status, count(*) OVER () AS source_rows
FROM erp_payments
