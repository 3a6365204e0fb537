WITH names AS (
    SELECT unnest(['event_id', 'event_type', 'user_id', 'product_id', 'timestamp', 'metadata',
                   'price', 'quantity', 'discount_applied', 'product_category', 'session_id'])
           AS field_name
), counts AS (
    SELECT field_name, content, count(*) AS n
    FROM (SELECT * EXCLUDE (file_name, line_no, landed_at) FROM wire_events)
         UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT field_name,
       coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (content = ''), 0)::BIGINT AS empty_count,
       count(content) AS distinct_values,
       max(length(content))::INT AS max_chars,
       first(content ORDER BY n DESC, content) FILTER (content IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (field_name)
GROUP BY field_name
