SELECT product_category, count(*) AS event_count,
       coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units_bought,
       coalesce(sum(price::DECIMAL(28, 2) * quantity) FILTER (event_type = 'purchase'), 0)
           AS revenue,
       count(*) FILTER (discount_applied) AS discounted_events
FROM stored_events
GROUP BY product_category
