WITH daily AS (
    SELECT product_category, ("timestamp" AT TIME ZONE 'UTC')::DATE AS event_date,
           count(*) AS purchases, coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS revenue
    FROM stored_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT d.product_category, d.event_date, d.purchases, d.revenue,
       sum(past.revenue) FILTER (d.event_date - past.event_date < 7) AS revenue_7d,
       coalesce(sum(past.revenue) FILTER (d.event_date - past.event_date = 7), 0)
           AS revenue_week_before,
       sum(past.revenue) AS revenue_to_date
FROM daily d
JOIN daily past
  ON past.product_category IS NOT DISTINCT FROM d.product_category
 AND past.event_date <= d.event_date
GROUP BY ALL
