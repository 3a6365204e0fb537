WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS burst
    FROM stored_events
    WHERE session_id IS NOT NULL
)
SELECT session_id, max(burst) AS peak_events,
       first("timestamp" ORDER BY burst DESC, "timestamp") AS peak_start,
       count(*) AS event_count, count(DISTINCT product_id) AS product_count
FROM bursts
GROUP BY session_id
HAVING max(burst) >= 20
