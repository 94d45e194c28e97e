WITH counts AS (
    SELECT
        'installs' AS source,
        count(*) AS total_rows,
        count(*) - count(updated_at) AS null_time,
        count(*) FILTER (updated_at >= '2024-01-31') AS future_time
    FROM installs
    UNION ALL BY NAME
    SELECT
        'module_usage' AS source,
        count(*) AS total_rows,
        count(*) - count(last_seen) AS null_time,
        count(*) FILTER (last_seen >= '2024-01-31') AS future_time,
        count(*) - count(user_id) AS null_user,
        count(user_id) FILTER (user_id NOT IN (SELECT id FROM installs)) AS unknown_user,
        count(*) - count(DISTINCT (user_id, module_id)) AS repeat,
        count(*) FILTER (module_id IS NULL OR module_id NOT IN (SELECT id FROM known_modules)) AS unknown_module
    FROM module_usage
    UNION ALL BY NAME
    SELECT
        'surface_usage' AS source,
        count(*) AS total_rows,
        count(*) - count(last_seen) AS null_time,
        count(*) FILTER (last_seen >= '2024-01-31') AS future_time,
        count(*) - count(user_id) AS null_user,
        count(user_id) FILTER (user_id NOT IN (SELECT id FROM installs)) AS unknown_user,
        count(*) - count(DISTINCT id) AS repeat
    FROM surface_usage
)
SELECT source, fault, bad_rows, total_rows
FROM counts UNPIVOT (bad_rows FOR fault IN (null_time, future_time, null_user, unknown_user, repeat, unknown_module))
