WITH gaps AS (
    SELECT user_id, seen_at, seen_at - lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at) AS gap
    FROM {{usable_checkins}}
)
SELECT user_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS checkins
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 90 MINUTE) OVER (PARTITION BY user_id ORDER BY seen_at) AS breaks
    FROM gaps
)
GROUP BY user_id, breaks
