WITH sightings AS (
    SELECT user_id, ingestion_timestamp AS seen, 'table' AS place FROM stored_events
    UNION ALL
    SELECT user_id, landed_at, 'feed' FROM wire_events
)
SELECT user_id, max(seen) AS last_seen,
       count(*) FILTER (place = 'table') AS stored_deleted,
       count(*) FILTER (place = 'feed') AS feed_deleted
FROM sightings
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING last_seen < TIMESTAMPTZ '2025-04-28 00:00:00Z'
