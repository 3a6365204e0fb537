SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date,
       count(DISTINCT file_name) AS file_count, count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landing_lines
GROUP BY landed_date
