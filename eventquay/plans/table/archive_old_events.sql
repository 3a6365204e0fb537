WITH aged AS (
    SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS event_date, ingestion_timestamp,
           ingestion_timestamp < TIMESTAMPTZ '2025-03-31 00:00:00Z' AS is_archived
    FROM stored_events
)
SELECT event_date,
       count(*) FILTER (NOT is_archived) AS live_rows,
       count(*) FILTER (is_archived) AS archived_rows,
       max(ingestion_timestamp) FILTER (is_archived) AS archived_through
FROM aged
GROUP BY event_date
