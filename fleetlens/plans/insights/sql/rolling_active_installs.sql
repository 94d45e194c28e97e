-- The exact counts that the install sketches estimate.
SELECT snapshot_date, type, os_platform AS platform, count(DISTINCT user_id) AS user_count
FROM {{usable_checkins}}
JOIN {{snapshot_periods}} ON seen_at::DATE BETWEEN first_day AND snapshot_date
WHERE app_name = 'main-app'
GROUP BY ALL
