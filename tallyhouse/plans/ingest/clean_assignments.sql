SELECT assignment_id, customer_id, seller_id, $year_first(started_on) AS started_on, $year_first(ended_on) AS ended_on,
       $year_first(ended_on) IS NULL AND left_on IS NULL AS is_current,
       $year_first(ended_on) IS NULL AND left_on IS NOT NULL AS is_orphaned,
       count(*) OVER () AS source_rows
FROM crm_assignments LEFT JOIN clean_sellers USING (seller_id)
