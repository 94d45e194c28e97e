WITH visits AS (
    SELECT DISTINCT user_id, seen_at::DATE AS day
    FROM checkins
    WHERE user_id IS NOT NULL AND seen_at IS NOT NULL AND app_name = 'main-app'
), firsts AS (
    SELECT user_id, least(min(day), min(created_at::DATE)) AS first_day
    FROM visits LEFT JOIN installs ON id = user_id
    GROUP BY user_id
), calendar AS (
    SELECT moment::DATE AS snapshot_date, type, reach
    FROM generate_series(DATE '2023-12-04', DATE '2024-02-04', INTERVAL 1 DAY) AS dates(moment),
        (VALUES ('1day', 1), ('7day', 7), ('30day', 30)) AS periods(type, reach)
), states AS (
    SELECT snapshot_date, type, user_id, first_day = snapshot_date AS is_new,
        bool_or(day >= snapshot_date - reach) AS today, bool_or(day < snapshot_date) AS yesterday
    FROM calendar
    JOIN visits ON day BETWEEN snapshot_date - reach - 1 AND snapshot_date
    JOIN firsts USING (user_id)
    GROUP BY ALL
)
SELECT
    snapshot_date,
    type,
    count(*) FILTER (today) AS active,
    count(*) FILTER (today AND yesterday) AS retained,
    count(*) FILTER (today AND is_new) AS new_users,
    count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS returned,
    count(*) FILTER (yesterday AND NOT today) AS lapsed
FROM calendar LEFT JOIN states USING (snapshot_date, type)
GROUP BY ALL
