-- The feed's accepted rows, each delivery once, numbered per event in their order of arrival.
SELECT *,
       row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, line_no) AS turn,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM (SELECT DISTINCT * FROM {{screened_feed}} WHERE reasons = '')
