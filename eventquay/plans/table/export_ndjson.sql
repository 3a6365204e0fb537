SELECT event_id, event_type, user_id, product_id, "timestamp",
       CASE WHEN json_valid(metadata) AND regexp_matches(metadata, '^\s*\{')
            THEN regexp_replace(regexp_extract(metadata, '(?s)\{.*\}'), '[\r\n]', ' ', 'g')
            ELSE metadata END AS metadata,
       price, quantity, discount_applied, product_category, session_id
FROM stored_events
