WITH sessions AS (
    SELECT session_id, first(device ORDER BY "timestamp", event_id) AS device
    FROM stored_events WHERE session_id IS NOT NULL GROUP BY session_id
), views AS (
    SELECT session_id, min("timestamp") AS reached FROM stored_events
    WHERE event_type = 'view' GROUP BY session_id
), clicks AS (
    SELECT session_id, min("timestamp") AS reached FROM stored_events JOIN views USING (session_id)
    WHERE event_type = 'click' AND "timestamp" >= views.reached GROUP BY session_id
), carts AS (
    SELECT session_id, min("timestamp") AS reached FROM stored_events JOIN clicks USING (session_id)
    WHERE event_type = 'add_to_cart' AND "timestamp" >= clicks.reached GROUP BY session_id
), buys AS (
    SELECT session_id, min("timestamp") AS reached FROM stored_events JOIN carts USING (session_id)
    WHERE event_type = 'purchase' AND "timestamp" >= carts.reached GROUP BY session_id
)
SELECT device, count(*) AS session_count, count(views.reached) AS viewed,
       count(clicks.reached) AS clicked, count(carts.reached) AS carted,
       count(buys.reached) AS purchased, purchased / nullif(viewed, 0) AS conversion
FROM sessions
LEFT JOIN views USING (session_id)
LEFT JOIN clicks USING (session_id)
LEFT JOIN carts USING (session_id)
LEFT JOIN buys USING (session_id)
GROUP BY device
