SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS landed_hour,
       count(*) AS input_rows,
       count(*) FILTER (reasons <> '') AS rejected_rows,
       count(*) FILTER (contains(reasons, 'missing_key')) AS missing_key,
       count(*) FILTER (contains(reasons, 'bad_time')) AS bad_time,
       count(*) FILTER (contains(reasons, 'bad_type')) AS bad_type,
       count(*) FILTER (contains(reasons, 'too_long')) AS too_long,
       count(*) FILTER (contains(reasons, 'bad_metadata')) AS bad_metadata,
       10 * rejected_rows > input_rows AS is_alert
FROM {{screened_feed}}
GROUP BY landed_hour
