SELECT grouping(device, browser, location)::INT AS rolled_up, device, browser, location,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price::DECIMAL(28, 2) * quantity) FILTER (event_type = 'purchase'), 0)
           AS revenue
FROM stored_events
GROUP BY CUBE (device, browser, location)
HAVING count(*) > 0
