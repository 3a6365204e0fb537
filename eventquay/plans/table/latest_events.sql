SELECT * FROM stored_events ORDER BY "timestamp" DESC, event_id LIMIT 5
