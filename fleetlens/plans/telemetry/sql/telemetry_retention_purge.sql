WITH users AS (
    SELECT user_id, max(active_at) AS last_active, count(*) AS size,
        bool_or(kind = 'usage') AND NOT bool_or(kind = 'install') AS is_erased
    FROM (
        SELECT id AS user_id, greatest(created_at, updated_at) AS active_at, 'install' AS kind FROM installs
        UNION ALL
        SELECT user_id, last_seen, 'usage' FROM module_usage
        UNION ALL
        SELECT user_id, last_seen, 'usage' FROM surface_usage
        UNION ALL
        SELECT user_id, received_at, 'checkin' FROM checkins
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id,
    CASE WHEN is_erased THEN 'erased' WHEN last_active < '2023-01-30' THEN 'expired' ELSE 'kept' END AS outcome,
    last_active, if(outcome = 'kept', 0, size) AS rows_deleted, if(outcome = 'kept', size, 0) AS rows_left
FROM users
