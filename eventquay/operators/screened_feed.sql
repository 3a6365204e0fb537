-- Every row of the feed, typed, with the reasons for which it is rejected.
WITH texts AS (
    SELECT *,
           trim("timestamp", ' ') AS time_text,
           trim(price, ' ') AS price_text,
           trim(quantity, ' ') AS quantity_text,
           lower(trim(discount_applied, ' ')) AS flag_text,
           CASE WHEN json_valid(metadata) THEN metadata END AS document
    FROM wire_events
), split AS (
    SELECT *,
           regexp_extract(
               time_text,
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?'
               || '(Z|[+-]\d\d(?::?\d\d)?)?$',
               ['to_minute', 'seconds', 'zone']) AS parts
    FROM texts
), typed AS (
    SELECT file_name, line_no, landed_at, event_id, event_type, user_id, product_id,
           TRY_CAST(CASE
               WHEN time_text LIKE '0000%' THEN NULL
               WHEN regexp_full_match(time_text, '\d{4}') THEN time_text || '-01-01T00:00:00Z'
               WHEN regexp_full_match(time_text, '\d{4}-\d\d') THEN time_text || '-01T00:00:00Z'
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d') THEN time_text || 'T00:00:00Z'
               WHEN parts.to_minute <> '' THEN parts.to_minute
                   || coalesce(nullif(parts.seconds, ''), ':00')
                   || coalesce(nullif(parts.zone, ''), 'Z')
           END AS TIMESTAMPTZ) AS "timestamp",
           document ->> '$.device' AS device,
           document ->> '$.browser' AS browser,
           document ->> '$.location' AS location,
           metadata,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(price_text AS DECIMAL(10, 2)) END AS price,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
                THEN TRY_CAST(quantity_text AS INT) END AS quantity,
           CASE WHEN flag_text IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN flag_text IN ('false', 'f', 'no', 'n', '0') THEN false END AS discount_applied,
           product_category, session_id,
           metadata IS NOT NULL AND document IS NULL AS has_bad_metadata,
           {'timestamp': split."timestamp", 'price': split.price, 'quantity': split.quantity,
            'discount_applied': split.discount_applied} AS sent
    FROM split
), checked AS (
    SELECT *,
           coalesce(event_type IN ('view', 'click', 'purchase', 'add_to_cart'), false) AS has_type,
           greatest(length(event_id), length(user_id), length(product_id), length(session_id),
                    length(product_category), 0) > 50
               OR greatest(length(event_type), length(device), length(browser), 0) > 20
               OR greatest(length(location), 0) > 10 AS is_too_long
    FROM typed
)
SELECT *,
       event_id IS NOT NULL AND "timestamp" IS NOT NULL AND has_type AS is_valid,
       concat_ws(',',
                 CASE WHEN event_id IS NULL THEN 'missing_key' END,
                 CASE WHEN "timestamp" IS NULL THEN 'bad_time' END,
                 CASE WHEN NOT has_type THEN 'bad_type' END,
                 CASE WHEN is_too_long THEN 'too_long' END,
                 CASE WHEN has_bad_metadata THEN 'bad_metadata' END) AS reasons
FROM checked
