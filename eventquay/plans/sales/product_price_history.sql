WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price)
                  OVER (PARTITION BY product_id ORDER BY "timestamp", event_id) AS opens
    FROM stored_events
    WHERE product_id IS NOT NULL AND price IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY product_id ORDER BY "timestamp", event_id) AS period_no
    FROM marked
)
SELECT product_id, period_no, price, lag(price) OVER periods AS previous_price,
       min("timestamp") AS valid_from, lead(min("timestamp")) OVER periods AS valid_to,
       count(*) AS event_count
FROM numbered
GROUP BY product_id, period_no, price
WINDOW periods AS (PARTITION BY product_id ORDER BY period_no)
