WITH feed AS (SELECT DISTINCT * FROM {{screened_feed}}),
files AS (
    SELECT file_name, (row_number() OVER (ORDER BY min(landed_at), file_name) - 1) // 10 AS batch_no
    FROM feed
    GROUP BY file_name
)
SELECT batch_no, count(DISTINCT file_name) AS file_count, count(*) AS input_rows,
       count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (reasons <> '') AS rejected_rows,
       count(DISTINCT event_id) FILTER (reasons = '') AS written_rows
FROM feed JOIN files USING (file_name)
GROUP BY batch_no
