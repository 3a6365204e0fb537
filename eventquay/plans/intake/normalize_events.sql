SELECT file_name, line_no,
       event_id, event_type, user_id, product_id, "timestamp", device, browser, location,
       metadata, price, quantity, discount_applied, product_category, session_id
FROM {{screened_feed}}
