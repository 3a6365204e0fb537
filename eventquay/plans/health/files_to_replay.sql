WITH last_attempts AS (
    SELECT * FROM (SELECT * FROM batch_log UNION ALL SELECT * FROM later_batch_log)
    QUALIFY started_at = max(started_at) OVER (PARTITION BY run_id, batch_id)
), lost AS (
    SELECT DISTINCT run_id, batch_id FROM last_attempts WHERE outcome = 'failed'
), done AS (
    SELECT run_id, batch_id FROM last_attempts WHERE outcome IN ('upserted', 'empty')
    EXCEPT SELECT * FROM lost
), missing AS (
    SELECT file_name, count(DISTINCT (run_id, batch_id)) AS lost_batches
    FROM batch_files JOIN lost USING (run_id, batch_id)
    WHERE file_name NOT IN (SELECT file_name FROM batch_files JOIN done USING (run_id, batch_id))
    GROUP BY file_name
), accepted AS {{accepted_deliveries}}
SELECT file_name,
       (SELECT min(landed_at) FROM batch_files f WHERE f.file_name = m.file_name) AS landed_at,
       lost_batches,
       (SELECT count(DISTINCT line_no) FROM wire_events w WHERE w.file_name = m.file_name)
           AS retained_rows,
       (SELECT count(*) FROM accepted a WHERE a.file_name = m.file_name) AS accepted_rows,
       (SELECT count(*) FROM accepted a WHERE a.file_name = m.file_name AND turn = deliveries)
           AS current_rows
FROM missing m
