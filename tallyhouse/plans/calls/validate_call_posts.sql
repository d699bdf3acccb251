WITH posts AS (
    SELECT DISTINCT post_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS request
    FROM call_posts
), given AS (
    SELECT DISTINCT ON (post_id, key) post_id, key, type, value ->> '$' AS text
    FROM posts, json_each(request)
    ORDER BY id DESC
), decoded AS (
    SELECT post_id, any_value(request) IS NOT NULL AS well_formed,
           max(TRY_CAST(text AS BIGINT)) FILTER (
               key = 'customer_id'
               AND (regexp_full_match(text, '-?[0-9]+') OR (type = 'DOUBLE' AND TRY_CAST(text AS DOUBLE) % 1 = 0))
           ) AS customer_id,
           max(text) FILTER (key = 'seller' AND type = 'VARCHAR' AND text <> '') AS seller,
           max(text) FILTER (key = 'status' AND text IN ('sold', 'thinking', 'not_interested', 'no_answer')) AS status,
           CASE WHEN count(*) FILTER (key = 'note') = 0 THEN ''
                ELSE max(text) FILTER (key = 'note' AND type = 'VARCHAR' AND length(text) <= 500) END AS note,
           max($year_first(text)) FILTER (key = 'queue_date') AS queue_date
    FROM posts LEFT JOIN given USING (post_id)
    GROUP BY post_id
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN ['body'] ELSE list_where(
               ['customer_id', 'note', 'queue_date', 'seller', 'status'],
               [customer_id IS NULL, note IS NULL, queue_date IS NULL, seller IS NULL, status IS NULL]
           ) END AS errors
    FROM decoded
)
SELECT post_id, errors = [] AS accepted, errors, CASE WHEN accepted THEN customer_id END AS customer_id,
       CASE WHEN accepted THEN seller END AS seller, CASE WHEN accepted THEN status END AS status,
       CASE WHEN accepted THEN note END AS note, CASE WHEN accepted THEN queue_date END AS queue_date
FROM judged
