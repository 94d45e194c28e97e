WITH modules AS (SELECT user_id AS id, list(module ORDER BY module) AS names FROM {{module_users}} GROUP BY ALL),
surfaces AS (
    SELECT user_id, count(DISTINCT id) AS pairs, first(surface_description ORDER BY last_seen DESC, id DESC) AS newest
    FROM surface_usage
    WHERE last_seen >= '2023-12-31'
    GROUP BY ALL
)
SELECT
    id,
    app_name,
    app_build,
    os_platform,
    coalesce(names, []) AS modules,
    coalesce(pairs, 0) AS surface_count,
    newest AS latest_surface
FROM installs
LEFT JOIN modules USING (id)
LEFT JOIN surfaces ON user_id = id
