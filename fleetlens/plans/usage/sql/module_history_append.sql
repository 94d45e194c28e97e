SELECT
    ts,
    type,
    ts::DATE AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT module) AS modules,
    sum(user_count)::BIGINT AS user_total
FROM (
    SELECT type, module, user_count, ts FROM module_history
    UNION ALL
    SELECT *, TIMESTAMP '2024-01-30 23:59:59' FROM {{modules_report}} WHERE length(module) <= 64
)
GROUP BY ALL
