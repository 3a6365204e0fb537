SELECT session_id, count(*) AS event_count,
       count(*) FILTER ("timestamp" > ingestion_timestamp) AS future_events,
       max(epoch_us("timestamp") - epoch_us(ingestion_timestamp)) / 1e6 AS ahead_s
FROM stored_events
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING future_events > 0
