WITH compared AS (
    SELECT event_id, f.turn IS NOT NULL AS was_sent, s.event_type IS NOT NULL AS is_stored,
           concat_ws(',',
               if(f.event_type IS DISTINCT FROM s.event_type, 'event_type', NULL),
               if(f.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
               if(f.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
               if(f."timestamp" IS DISTINCT FROM s."timestamp", 'timestamp', NULL),
               if(f.device IS DISTINCT FROM s.device, 'device', NULL),
               if(f.browser IS DISTINCT FROM s.browser, 'browser', NULL),
               if(f.location IS DISTINCT FROM s.location, 'location', NULL),
               if(f.price IS DISTINCT FROM s.price, 'price', NULL),
               if(f.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
               if(f.discount_applied IS DISTINCT FROM s.discount_applied, 'discount_applied', NULL),
               if(f.product_category IS DISTINCT FROM s.product_category, 'product_category', NULL),
               if(f.session_id IS DISTINCT FROM s.session_id, 'session_id', NULL)
           ) AS differing
    FROM {{last_arrivals}} f FULL JOIN stored_events s USING (event_id)
)
SELECT event_id,
       CASE WHEN NOT is_stored THEN 'missing' WHEN NOT was_sent THEN 'unexpected'
            WHEN differing = '' THEN 'matched' ELSE 'changed' END AS status,
       if(is_stored AND was_sent, nullif(differing, ''), NULL) AS changed_columns
FROM compared
