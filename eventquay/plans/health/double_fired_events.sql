SELECT event_id, session_id, event_type,
       lag(event_id) OVER same_action AS previous_event_id,
       epoch_us("timestamp") - epoch_us(lag("timestamp") OVER same_action) AS gap_us
FROM stored_events
WHERE session_id IS NOT NULL AND product_id IS NOT NULL
WINDOW same_action AS (PARTITION BY session_id, product_id, event_type
                       ORDER BY "timestamp", event_id)
QUALIFY gap_us <= 1000000
