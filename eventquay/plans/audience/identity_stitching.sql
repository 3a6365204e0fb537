WITH RECURSIVE seats AS (
    SELECT DISTINCT session_id, user_id FROM stored_events WHERE user_id <> '' AND session_id <> ''
), neighbours AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b
    FROM seats x JOIN seats y ON x.session_id = y.session_id AND x.user_id <> y.user_id
), shared AS (
    SELECT a AS user_id FROM neighbours GROUP BY a HAVING count(*) > 20
), ties AS (
    SELECT * FROM neighbours WHERE a NOT IN (FROM shared) AND b NOT IN (FROM shared)
), reach(user_id, reached) AS (
    SELECT DISTINCT user_id, user_id FROM stored_events WHERE user_id <> ''
    UNION
    SELECT user_id, b FROM reach JOIN ties ON a = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size,
       user_id IN (FROM shared) AS is_shared
FROM reach
GROUP BY user_id
