WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', "timestamp" AT TIME ZONE 'UTC')::DATE AS week
    FROM stored_events
    WHERE user_id IS NOT NULL
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort_week, week_offset, cohort_size
