WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day
          FROM stored_events WHERE user_id IS NOT NULL)
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
