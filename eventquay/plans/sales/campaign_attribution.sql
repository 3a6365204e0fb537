WITH documents AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS document FROM stored_events
), touches AS (
    SELECT user_id, "timestamp", event_id, document ->> '$.campaign' AS campaign
    FROM documents
    WHERE json_type(document, '$.campaign') = 'VARCHAR'
), credited AS (
    SELECT t.campaign, p.user_id, p.price, p.quantity
    FROM stored_events p
    LEFT JOIN touches t
      ON t.user_id = p.user_id
     AND t."timestamp" BETWEEN p."timestamp" - INTERVAL 168 HOURS AND p."timestamp"
    WHERE p.event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY p.event_id
                               ORDER BY t."timestamp" DESC, t.event_id DESC) = 1
)
SELECT campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS revenue
FROM credited
GROUP BY campaign
