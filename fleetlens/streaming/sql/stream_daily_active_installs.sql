SELECT
    seen_at::DATE AS day,
    os_platform AS platform,
    count(DISTINCT user_id) AS user_count,
    count(*) AS checkins,
    count(*) FILTER (received_at::DATE > seen_at::DATE) AS late
FROM {{usable_checkins}}
WHERE app_name = 'main-app'
GROUP BY ALL
