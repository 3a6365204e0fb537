WITH batches AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, batch_id) AS attempts,
           input_rows IS NOT NULL AND duration_ms > 0 AS is_timed
    FROM (SELECT DISTINCT * FROM batch_log)
    QUALIFY started_at = max(started_at) OVER (PARTITION BY run_id, batch_id)
)
SELECT run_id, count(*) AS batch_count,
       count(*) FILTER (attempts > 1) AS retried_batches,
       count(*) FILTER (duration_ms > 5000) AS slow_batches,
       coalesce(sum(input_rows), 0)::BIGINT AS total_input,
       total_input / nullif((epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6, 0)
           AS input_rate,
       sum(input_rows) FILTER (is_timed) / (sum(duration_ms) FILTER (is_timed) / 1000)
           AS processing_rate,
       avg(duration_ms) AS mean_duration_ms,
       processing_rate > input_rate AS keeps_up
FROM batches
GROUP BY run_id
