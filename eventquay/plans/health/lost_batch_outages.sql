WITH batches AS (
    SELECT *, outcome IS NOT DISTINCT FROM 'failed' AS is_lost
    FROM (SELECT DISTINCT * FROM batch_log)
    QUALIFY started_at = max(started_at) OVER (PARTITION BY run_id, batch_id)
), stretches AS (
    SELECT *, lead(started_at) OVER run AS next_start,
           row_number() OVER run
               - row_number() OVER (PARTITION BY run_id, is_lost ORDER BY batch_id) AS stretch
    FROM batches
    WINDOW run AS (PARTITION BY run_id ORDER BY batch_id)
)
SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batch_count, coalesce(sum(valid_rows), 0)::BIGINT AS lost_rows,
       first(started_at ORDER BY batch_id) AS began_at,
       last(next_start ORDER BY batch_id) AS resumed_at
FROM stretches
WHERE is_lost
GROUP BY run_id, stretch
