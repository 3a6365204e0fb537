WITH records AS {{landed_records}},
documents AS (
    SELECT 'event' AS scope, record AS document, landed_at FROM records
    UNION ALL
    SELECT 'metadata', record -> '$.metadata', landed_at FROM records
    WHERE json_type(record, '$.metadata') = 'OBJECT'
), fields AS (
    SELECT scope, landed_at,
           unnest(json_keys(document)) AS field_name,
           unnest(json_type(document, '$.*')) AS kind
    FROM documents
)
SELECT scope, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS record_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       CASE scope
           WHEN 'event' THEN field_name IN (
               'event_id', 'event_type', 'user_id', 'product_id', 'timestamp', 'metadata', 'price',
               'quantity', 'discount_applied', 'product_category', 'session_id')
           ELSE field_name IN ('device', 'browser', 'location') END AS is_declared
FROM fields
GROUP BY ALL
