WITH events AS (
    SELECT DISTINCT event_id, event_type, "timestamp" AT TIME ZONE 'UTC' AS clock
    FROM {{screened_feed}}
    WHERE is_valid
      AND "timestamp" BETWEEN landed_at - INTERVAL 24 HOURS AND landed_at + INTERVAL 1 HOUR
), windows AS (
    SELECT event_type,
           time_bucket(INTERVAL 15 MINUTES, clock) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM events
)
SELECT opens AT TIME ZONE 'UTC' AS window_start,
       (opens + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       event_type, count(*) AS event_count
FROM windows
GROUP BY opens, event_type
