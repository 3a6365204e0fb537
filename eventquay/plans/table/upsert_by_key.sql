WITH updates AS {{last_arrivals}}
SELECT event_id, event_type, user_id, product_id, "timestamp", device, browser, location,
       metadata, price, quantity, discount_applied, product_category, session_id,
       if(event_id IN (SELECT event_id FROM stored_events), 'updated', 'inserted') AS merge_action
FROM updates
UNION ALL
SELECT * EXCLUDE (ingestion_timestamp), 'kept' FROM stored_events ANTI JOIN updates USING (event_id)
