WITH changed AS (
    SELECT
        user_id AS id,
        newest.app_name,
        newest.app_build,
        newest.os_platform,
        newest.os_release,
        newest.os_arch,
        if(installs.id IS NULL, first_seen, created_at) AS created_at,
        seen_at AS updated_at
    FROM {{newest_checkins}} AS newest
    JOIN (SELECT user_id, min(seen_at) AS first_seen FROM checkins GROUP BY ALL) USING (user_id)
    LEFT JOIN installs ON installs.id = user_id
    WHERE installs.updated_at IS NULL OR installs.updated_at < seen_at
)
SELECT * FROM changed
UNION ALL
SELECT * FROM installs WHERE id NOT IN (SELECT id FROM changed)
