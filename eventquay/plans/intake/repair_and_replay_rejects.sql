WITH feed AS (SELECT DISTINCT * FROM {{screened_feed}}),
repaired AS (
    SELECT file_name, line_no, landed_at, event_id, reasons, is_too_long,
           translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS event_type,
           CASE WHEN regexp_full_match(sent."timestamp", '\d{10}')
                THEN make_timestamptz(TRY_CAST(sent."timestamp" AS BIGINT) * 1000000)
                WHEN regexp_full_match(sent."timestamp", '\d{13}')
                THEN make_timestamptz(TRY_CAST(sent."timestamp" AS BIGINT) * 1000)
                ELSE "timestamp" END AS "timestamp"
    FROM feed
), screened AS (
    SELECT *,
           coalesce(event_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT is_too_long
                    AND event_type IN ('view', 'click', 'purchase', 'add_to_cart'), false) AS passes
    FROM repaired
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, passes
                                 ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place
    FROM screened
)
SELECT file_name, line_no, event_id, event_type, "timestamp",
       CASE WHEN NOT passes THEN 'rejected' WHEN place = 1 THEN 'applied'
            ELSE 'superseded' END AS outcome
FROM placed
WHERE reasons <> ''
