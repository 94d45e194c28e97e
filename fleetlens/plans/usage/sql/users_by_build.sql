SELECT type, app_build, version, rule, count(*) AS user_count
FROM {{installs_per_period}}
JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
GROUP BY ALL
