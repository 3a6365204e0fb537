WITH usual AS (
    SELECT product_id, product_category AS usual_category,
           count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS usual_share
    FROM stored_events
    WHERE product_category <> ''
    GROUP BY product_id, product_category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_category) = 1
)
SELECT event_id, product_id, product_category, usual_category,
       if(coalesce(product_category, '') = '', 'missing', 'conflict') AS finding, usual_share
FROM stored_events JOIN usual USING (product_id)
WHERE product_category IS DISTINCT FROM usual_category
