WITH additions AS (
    SELECT * FROM stored_events
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id
                               ORDER BY "timestamp" DESC, event_id DESC) = 1
), purchases AS (
    SELECT * FROM stored_events WHERE event_type = 'purchase'
)
SELECT session_id, product_id, user_id, "timestamp" AS added_at,
       (price::DECIMAL(28, 2) * quantity)::DECIMAL(38, 2) AS cart_value,
       (SELECT min(p."timestamp") FROM purchases p
        WHERE p.user_id = a.user_id AND p.product_id = a.product_id
          AND p."timestamp" BETWEEN a."timestamp" AND a."timestamp" + INTERVAL 168 HOURS)
           AS recovered_at
FROM additions a
WHERE NOT EXISTS (SELECT 1 FROM purchases p
                  WHERE p.session_id = a.session_id AND p.product_id = a.product_id
                    AND p."timestamp" >= a."timestamp")
