WITH sales AS (
    SELECT product_category, product_id,
           coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_bought, count(DISTINCT user_id) AS buyers
    FROM stored_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_category,
       row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id)::INT
           AS product_rank,
       product_id, revenue, units_bought, buyers
FROM sales
QUALIFY product_rank <= 10
