SELECT seller, count(*) AS contacts,
       CAST(row_number() OVER (ORDER BY count(*) DESC, seller NULLS LAST) AS INT) AS list_rank
FROM rule_call_queue
GROUP BY seller
