SELECT event_id, u.event_type, u.user_id, u.product_id, u."timestamp", u.device, u.browser,
       u.location, u.landed_at AS ingestion_timestamp, u.metadata, u.price, u.quantity,
       u.discount_applied, u.product_category, u.session_id,
       if(s.ingestion_timestamp IS NULL, 'inserted', 'updated') AS merge_action
FROM {{last_arrivals}} u LEFT JOIN stored_events s USING (event_id)
WHERE s.ingestion_timestamp IS NULL OR u.landed_at > s.ingestion_timestamp
