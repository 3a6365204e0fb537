WITH hourly AS (
    SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS landed_hour,
           count(*) FILTER (turn = 1 AND event_id NOT IN (SELECT event_id FROM stored_events))
               AS new_events
    FROM {{accepted_deliveries}}
    GROUP BY landed_hour
)
SELECT *,
       ((SELECT count(*) FROM stored_events) + sum(new_events) OVER (ORDER BY landed_hour))::BIGINT
           AS stored_count
FROM hourly
