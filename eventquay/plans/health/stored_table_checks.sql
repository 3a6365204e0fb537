WITH documents AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS document FROM stored_events
), checked AS (
    SELECT check_name, event_id, ingestion_timestamp, CASE check_name
        WHEN 'unknown_type' THEN event_type NOT IN ('view', 'click', 'purchase', 'add_to_cart')
        WHEN 'too_long' THEN
            greatest(length(event_id), length(user_id), length(product_id), length(session_id),
                     length(product_category)) > 50
            OR greatest(length(event_type), length(device), length(browser)) > 20
            OR length(location) > 10
        WHEN 'bad_metadata' THEN NOT json_valid(metadata)
        WHEN 'columns_contradict_metadata' THEN
            device IS DISTINCT FROM (document ->> '$.device')
            OR browser IS DISTINCT FROM (document ->> '$.browser')
            OR location IS DISTINCT FROM (document ->> '$.location')
        WHEN 'blank_or_padded_id' THEN regexp_matches(event_id, '^$|^ | $')
        WHEN 'stored_before_it_happened' THEN ingestion_timestamp < "timestamp"
        WHEN 'price_not_positive' THEN price <= 0
        WHEN 'quantity_not_positive' THEN quantity <= 0
        ELSE event_type IN ('add_to_cart', 'purchase') AND (price IS NULL OR quantity IS NULL)
    END AS fails
    FROM unnest(['unknown_type', 'too_long', 'bad_metadata', 'columns_contradict_metadata',
                 'blank_or_padded_id', 'stored_before_it_happened', 'price_not_positive',
                 'quantity_not_positive', 'cart_action_without_amount']) AS checks(check_name)
    LEFT JOIN documents ON true
)
SELECT check_name, count(event_id) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       min(ingestion_timestamp) FILTER (fails) AS first_written,
       max(ingestion_timestamp) FILTER (fails) AS last_written,
       min(event_id) FILTER (fails) AS example_id
FROM checked
GROUP BY check_name
