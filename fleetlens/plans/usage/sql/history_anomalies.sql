WITH daily AS (SELECT snapshot_date, type, module, user_count FROM {{history_compaction}}),
compared AS (
    SELECT today.*, median(past.user_count::DOUBLE) AS baseline
    FROM daily AS today
    JOIN daily AS past USING (type, module)
    WHERE today.snapshot_date - past.snapshot_date BETWEEN 1 AND 14
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT *, if(user_count > 2 * baseline, 'spike', 'drop') AS direction
FROM compared
WHERE abs(user_count - baseline) >= 10 AND (user_count > 2 * baseline OR user_count < baseline / 2)
