WITH entries AS (
    SELECT started_at AS ingestion_timestamp, written_rows AS logged, 0 AS found
    FROM (SELECT DISTINCT * FROM batch_log WHERE written_rows > 0)
    UNION ALL
    SELECT ingestion_timestamp, 0, 1 FROM stored_events
)
SELECT ingestion_timestamp, sum(logged)::BIGINT AS logged_rows, sum(found)::BIGINT AS stored_rows,
       CASE WHEN logged_rows = 0 THEN 'unlogged' WHEN stored_rows > logged_rows THEN 'surplus'
            WHEN stored_rows < logged_rows THEN 'overwritten' ELSE 'intact' END AS status
FROM entries
GROUP BY ingestion_timestamp
