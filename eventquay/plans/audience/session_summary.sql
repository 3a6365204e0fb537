SELECT session_id, count(*) AS event_count,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM stored_events
WHERE session_id IS NOT NULL
GROUP BY session_id
