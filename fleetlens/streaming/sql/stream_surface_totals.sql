SELECT
    entry.surface_description AS description,
    count(DISTINCT (user_id, entry.surface_serial)) AS count,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen
FROM (SELECT user_id, seen_at, unnest(surfaces) AS entry FROM {{usable_checkins}})
WHERE description IS NOT NULL
GROUP BY ALL
