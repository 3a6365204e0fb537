WITH events AS (
    SELECT (s."timestamp" AT TIME ZONE 'UTC')::DATE AS old_date,
           (u."timestamp" AT TIME ZONE 'UTC')::DATE AS new_date
    FROM stored_events s FULL JOIN {{last_arrivals}} u USING (event_id)
), dated AS (
    SELECT *, unnest(list_distinct([old_date, new_date])) AS event_date FROM events
)
SELECT event_date,
       count(*) FILTER (old_date = event_date) AS rows_before,
       count(*) FILTER (old_date IS NULL) AS inserted,
       count(*) FILTER (old_date = new_date) AS replaced,
       count(*) FILTER (old_date <> event_date) AS moved_in,
       count(*) FILTER (new_date <> event_date) AS moved_out,
       count(*) FILTER (coalesce(new_date, old_date) = event_date) AS rows_after
FROM dated
GROUP BY event_date
