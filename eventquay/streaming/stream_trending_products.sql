WITH counts AS (
    SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS event_date, product_id, count(*) AS view_count
    FROM stored_events
    WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY view_count DESC, product_id)::INT
           AS product_rank,
       product_id, view_count
FROM counts
QUALIFY product_rank <= 10
