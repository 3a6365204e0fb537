WITH delays AS (
    SELECT (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
           (epoch_us(ingestion_timestamp) - epoch_us(max(landed_at))) / 1e6 AS delay_s
    FROM stored_events JOIN wire_events USING (event_id)
    WHERE landed_at <= ingestion_timestamp
    GROUP BY event_id, ingestion_timestamp
)
SELECT ingestion_date, count(*) AS event_count, min(delay_s) AS min_s,
       quantile_cont(delay_s, 0.5) AS median_s, quantile_cont(delay_s, 0.95) AS p95_s,
       max(delay_s) AS max_s, count(*) FILTER (delay_s > 10) AS over_limit
FROM delays
GROUP BY ingestion_date
