WITH deliveries AS (
    SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS event_date,
           (landed_at AT TIME ZONE 'UTC')::DATE AS landed_on,
           if(event_type = 'purchase', price::DECIMAL(28, 2) * quantity, NULL) AS earned
    FROM {{accepted_deliveries}}
), marked AS (
    SELECT event_date, earned, turn = deliveries AS is_final,
           turn = (SELECT max(turn) FROM deliveries other
                   WHERE other.event_id = d.event_id AND other.landed_on <= d.event_date)
               AS is_closed
    FROM deliveries d
)
SELECT event_date,
       count(*) FILTER (is_closed) AS closed_events,
       count(*) FILTER (is_final) AS final_events,
       coalesce(sum(earned) FILTER (is_closed), 0) AS closed_revenue,
       coalesce(sum(earned) FILTER (is_final), 0) AS final_revenue
FROM marked
WHERE is_closed OR is_final
GROUP BY event_date
