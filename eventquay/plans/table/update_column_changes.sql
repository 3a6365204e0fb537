WITH names AS (
    SELECT unnest(['event_type', 'user_id', 'product_id', 'timestamp', 'device', 'browser',
                   'location', 'price', 'quantity', 'discount_applied', 'product_category',
                   'session_id']) AS column_name
), versions AS (
    SELECT *, 0 AS turn FROM stored_events
    UNION ALL BY NAME
    SELECT * FROM {{accepted_deliveries}}
), cells AS (
    SELECT event_id, turn, column_name, to_json(versions) ->> column_name AS later
    FROM versions, names
), updates AS (
    SELECT column_name, turn, later, lag(later) OVER history AS earlier
    FROM cells
    WINDOW history AS (PARTITION BY event_id, column_name ORDER BY turn)
    QUALIFY row_number() OVER history > 1
)
SELECT column_name,
       count(turn) FILTER (earlier <> later) AS changed,
       count(turn) FILTER (earlier IS NOT NULL AND later IS NULL) AS nulled,
       count(turn) FILTER (earlier IS NULL AND later IS NOT NULL) AS filled,
       count(turn) FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged
FROM names LEFT JOIN updates USING (column_name)
GROUP BY column_name
