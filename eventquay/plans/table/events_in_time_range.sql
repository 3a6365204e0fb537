SELECT *
FROM stored_events
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-22 17:00:00Z'
  AND "timestamp" < TIMESTAMPTZ '2025-03-30 00:00:00Z'
