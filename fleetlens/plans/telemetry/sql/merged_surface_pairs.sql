-- The surface usage after the merge, without the ids of new pairs.
SELECT user_id, surface_serial, surface_description, max(last_seen) AS last_seen, min(id) AS old_id
FROM (
    SELECT * FROM surface_usage WHERE user_id IS NOT NULL
    UNION ALL
    SELECT NULL, user_id, entry.surface_serial, entry.surface_description, seen_at
    FROM (SELECT user_id, seen_at, unnest(surfaces) AS entry FROM {{usable_checkins}})
    WHERE entry IS NOT NULL
)
GROUP BY ALL
