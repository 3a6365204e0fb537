WITH marked AS (
    SELECT *,
           event_type = 'add_to_cart' AND product_id IS NOT NULL AND row_number() OVER (
               PARTITION BY session_id, product_id, event_type IN ('add_to_cart', 'purchase')
               ORDER BY "timestamp" DESC, event_id DESC) = 1 AS is_in_cart
    FROM stored_events
    WHERE session_id IS NOT NULL
)
SELECT session_id, count(*) AS event_count, max("timestamp") AS last_time,
       last(event_type ORDER BY "timestamp", event_id) AS last_event_type,
       count(*) FILTER (is_in_cart) AS cart_products,
       coalesce(sum(price::DECIMAL(28, 2) * quantity) FILTER (is_in_cart), 0) AS cart_value
FROM marked
GROUP BY session_id
