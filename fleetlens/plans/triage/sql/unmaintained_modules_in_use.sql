SELECT
    module,
    users AS user_count,
    CASE
        WHEN repo IS NULL THEN 'missing'
        WHEN archived THEN 'archived'
        WHEN pushed_at IS NULL OR pushed_at < '2023-01-30' THEN 'idle'
    END AS reason,
    (
        SELECT count(*) FROM {{bot_pull_requests}} AS bumps
        WHERE state = 'open' AND bumps.repo = 'plugin-module-' || module
    ) AS open_bumps
FROM {{users_per_module}}
LEFT JOIN (SELECT DISTINCT * FROM repos) ON repo = 'plugin-module-' || module
WHERE reason IS NOT NULL
