SELECT
    id,
    repo,
    decision,
    coalesce(users, 0) AS user_count,
    row_number() OVER (ORDER BY user_count DESC, id) AS position
FROM {{merge_plan_all}}
LEFT JOIN {{users_per_module}} ON repo = 'plugin-module-' || module
WHERE decision <> 'merge'
