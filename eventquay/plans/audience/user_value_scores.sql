WITH buyers AS (
    SELECT user_id, max("timestamp") AS last_purchase, count(*) AS purchases,
           coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS revenue
    FROM stored_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
