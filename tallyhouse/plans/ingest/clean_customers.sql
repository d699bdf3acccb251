WITH registered AS (
    SELECT * REPLACE (coalesce($year_first(registered_on), $day_first(registered_on)) AS registered_on),
           nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS digits
    FROM crm_customers
), padded AS (
    SELECT * REPLACE (repeat('0', greatest(14 - length(digits), 0)) || digits AS tax_id) FROM registered
)
SELECT customer_id, tax_id,
       CASE WHEN legal_name IS NOT NULL THEN coalesce(array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN string_split(legal_name, ' ') IF word <> ''], ' '
       ), '') END AS legal_name,
       segment, city, state, district, registered_on, active = 'Y' AS active,
       list_sort(coalesce(list(customer_id) OVER (business ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), []))
           AS duplicate_ids,
       count(*) OVER () AS source_rows
FROM padded
WINDOW business AS (
    PARTITION BY coalesce(tax_id, 'alone ' || customer_id)
    ORDER BY registered_on NULLS LAST,
             CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(customer_id AS HUGEINT) END
                 NULLS LAST,
             customer_id
)
QUALIFY row_number() OVER business = 1
