SELECT event_id, event_type, user_id, product_id, "timestamp", device, browser, location,
       metadata, price, quantity, discount_applied, product_category, session_id,
       file_name, line_no, deliveries
FROM {{last_arrivals}}
