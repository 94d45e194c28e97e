SELECT
    ts::DATE AS snapshot_date,
    type,
    module,
    id,
    user_count::BIGINT AS user_count,
    ts,
    count(*) OVER (PARTITION BY ts::DATE, type, module) AS copies
FROM module_history
QUALIFY row_number() OVER (PARTITION BY ts::DATE, type, module ORDER BY ts DESC, id DESC) = 1
