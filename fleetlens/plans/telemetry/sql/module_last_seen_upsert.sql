SELECT user_id, module_id, max(last_seen) AS last_seen, bool_and(is_new) AS is_new
FROM (
    SELECT *, false AS is_new FROM module_usage WHERE user_id IS NOT NULL AND module_id IS NOT NULL
    UNION ALL
    SELECT user_id, known.id, seen_at, true
    FROM (SELECT user_id, seen_at, unnest(modules) AS entry FROM {{usable_checkins}})
    JOIN known_modules AS known ON known.module_type = entry.module_type AND known.module_name = entry.module_name
    WHERE known.module_version IN ('', entry.module_version)
)
GROUP BY ALL
