SELECT c.event_id AS cart_event_id, c.session_id, c.product_id, c."timestamp" AS added_at,
       p.event_id AS purchase_event_id, p."timestamp" AS purchased_at
FROM stored_events c
LEFT JOIN stored_events p
  ON p.event_type = 'purchase' AND p.session_id = c.session_id AND p.product_id = c.product_id
 AND p."timestamp" BETWEEN c."timestamp" AND c."timestamp" + INTERVAL 30 MINUTES
WHERE c.event_type = 'add_to_cart'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p."timestamp", p.event_id) = 1
