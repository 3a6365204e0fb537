SELECT product_category, discount_applied,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       purchases / nullif(view_count, 0) AS purchases_per_view,
       avg(quantity) FILTER (event_type = 'purchase') AS mean_quantity,
       (median(price::DECIMAL(12, 3)) FILTER (event_type = 'purchase'))::DOUBLE AS median_price
FROM stored_events
GROUP BY product_category, discount_applied
