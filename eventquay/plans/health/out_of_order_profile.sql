WITH valid AS (SELECT DISTINCT * FROM {{screened_feed}} WHERE is_valid),
marks AS (
    SELECT landed_at,
           max(max("timestamp") FILTER ("timestamp" <= landed_at))
               OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM valid
    GROUP BY landed_at
), lags AS (
    SELECT line_no, epoch_us(mark) - epoch_us("timestamp") AS behind_us
    FROM valid JOIN marks USING (landed_at)
)
SELECT limit_s, count(line_no) AS row_count,
       count(*) FILTER (behind_us > limit_s::BIGINT * 1000000) AS late_rows,
       late_rows / nullif(row_count, 0) AS late_share
FROM (VALUES (0), (60), (600), (3600), (86400), (604800)) AS limits(limit_s) LEFT JOIN lags ON true
GROUP BY limit_s
