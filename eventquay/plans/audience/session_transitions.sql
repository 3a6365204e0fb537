WITH moves AS (
    SELECT event_type AS from_type, lead(event_type) OVER steps AS to_type,
           epoch_us(lead("timestamp") OVER steps) - epoch_us("timestamp") AS gap_us
    FROM stored_events
    WHERE session_id IS NOT NULL
    WINDOW steps AS (PARTITION BY session_id ORDER BY "timestamp", event_id)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       median(gap_us) / 1e6 AS median_gap_s
FROM moves
GROUP BY from_type, to_type
