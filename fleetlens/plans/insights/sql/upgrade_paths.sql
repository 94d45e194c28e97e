WITH moves AS (
    SELECT *, lag(version) OVER (PARTITION BY user_id ORDER BY seen_at, checkin_id) AS from_version
    FROM {{release_checkins}}
    QUALIFY from_version <> version
)
SELECT
    from_version,
    version AS to_version,
    count(*) AS moves,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (next_version = from_version) AS reverted
FROM (SELECT *, lead(version) OVER (PARTITION BY user_id ORDER BY seen_at, checkin_id) AS next_version FROM moves)
GROUP BY ALL
