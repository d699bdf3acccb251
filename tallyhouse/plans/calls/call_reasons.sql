SELECT customer_id,
       CASE WHEN open_opps > 0 THEN 'open_opportunity'
            WHEN relative_delay >= 1.5 THEN 'overdue'
            WHEN orders_90d = 0 THEN 'lapsed'
            WHEN bought_launch = 1 THEN 'bought_launch'
            WHEN visits_90d > 0 AND visit_conversion = 0 THEN 'visited_no_order'
            ELSE 'high_score' END AS reason
FROM customer_features
