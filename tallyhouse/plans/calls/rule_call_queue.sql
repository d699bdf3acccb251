SELECT seller, CAST(row_number() OVER (PARTITION BY seller ORDER BY score DESC, customer_id) AS INT) AS call_order,
       customer_id, legal_name, city, state, score, band, avg_ticket, reason, sku AS suggested_sku, stock_balance,
       coalesce(
           'Offer ' || sku || coalesce(' (' || description || ')', '') || ' again: '
               || coalesce(stock_balance || ' in stock.', 'no stock balance is on record.'),
           'There is nothing to suggest for restocking.'
       ) AS suggestion
FROM (FROM eligible_customers JOIN rule_score_bands USING (customer_id) ORDER BY score DESC, customer_id LIMIT 200)
JOIN customer_dim USING (customer_id)
JOIN rfm_features USING (customer_id)
JOIN call_reasons USING (customer_id)
LEFT JOIN (FROM suggest_products WHERE suggestion_rank = 1) USING (customer_id)
