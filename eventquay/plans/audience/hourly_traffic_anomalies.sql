WITH counts AS (
    SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS events
    FROM stored_events
    GROUP BY hour
), hours AS (
    SELECT DISTINCT hour::DATE + to_hours(h) AS hour FROM counts, range(24) AS day(h)
), compared AS (
    SELECT hours.hour, max(coalesce(events, 0)) FILTER (days_back = 0) AS event_count,
           (median(coalesce(events, 0)) FILTER (days_back > 0))::BIGINT AS baseline
    FROM hours
    CROSS JOIN range(8) AS week(days_back)
    LEFT JOIN counts ON counts.hour = hours.hour - to_hours(24 * days_back)
    GROUP BY hours.hour
)
SELECT hour AT TIME ZONE 'UTC' AS hour_start, event_count, baseline,
       CASE WHEN baseline = 0 THEN 'unknown' WHEN event_count > 3 * baseline THEN 'spike'
            WHEN 3 * event_count < baseline THEN 'drop' ELSE 'normal' END AS status
FROM compared
