SELECT event_id, "timestamp" AS stored_time,
       max("timestamp") OVER (PARTITION BY event_id) AS newest_time, price, landed_at
FROM {{accepted_deliveries}}
QUALIFY turn = deliveries AND stored_time < newest_time
