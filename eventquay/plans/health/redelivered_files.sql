WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, count(*) AS line_count,
           min(landed_at) AS landed_at
    FROM landing_lines
    GROUP BY file_name
)
SELECT file_name, first_value(file_name) OVER equals AS original_file, line_count, landed_at,
       first_value(landed_at) OVER equals AS original_landed_at
FROM files
WINDOW equals AS (PARTITION BY content ORDER BY landed_at, file_name)
QUALIFY file_name <> original_file
