WITH weekly AS (SELECT snapshot_date, module, user_count FROM {{history_compaction}} WHERE type = '7day'),
compared AS (
    SELECT
        today.*,
        max(past.user_count) FILTER (past.snapshot_date = today.snapshot_date - 7) AS week_ago,
        avg(past.user_count) FILTER (past.snapshot_date > today.snapshot_date - 7) AS moving_mean
    FROM weekly AS today
    JOIN weekly AS past ON past.module = today.module AND past.snapshot_date <= today.snapshot_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (moving_mean),
    (user_count - week_ago) / nullif(week_ago, 0) AS growth,
    moving_mean,
    rank() OVER (PARTITION BY snapshot_date ORDER BY user_count DESC) AS rank
FROM compared
