WITH paced AS (
    SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER steps) AS pause_us
    FROM stored_events
    WHERE user_id IS NOT NULL
    WINDOW steps AS (PARTITION BY user_id ORDER BY "timestamp", event_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause_us IS NULL OR pause_us >= 1800000000)
                  OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit_no
    FROM paced
)
SELECT user_id, visit_no, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY user_id, visit_no
