SELECT 'session' AS lookup, * FROM stored_events
WHERE session_id = (SELECT session_id FROM stored_events WHERE session_id IS NOT NULL
                    ORDER BY "timestamp" DESC, event_id LIMIT 1)
UNION ALL
SELECT 'category', * FROM stored_events WHERE product_category = 'Reading'
