WITH contents AS (
    SELECT *, (event_type, user_id, product_id, "timestamp", device, browser, location, price,
               quantity, discount_applied, product_category, session_id) AS content
    FROM {{accepted_deliveries}}
), openers AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY event_id ORDER BY turn)
)
SELECT event_id, row_number() OVER versions AS version_no,
       landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to,
       event_type, "timestamp", price, quantity, session_id
FROM openers
WINDOW versions AS (PARTITION BY event_id ORDER BY turn)
