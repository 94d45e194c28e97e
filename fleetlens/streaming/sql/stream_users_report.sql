SELECT type, version, count(*) AS user_count
FROM {{newest_checkins}}
JOIN {{periods}} ON seen_at >= DATE '2024-02-04' - days
JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
WHERE app_name = 'main-app'
GROUP BY ALL
