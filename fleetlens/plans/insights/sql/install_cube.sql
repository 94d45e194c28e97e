SELECT
    type,
    grouping(version, os_platform, os_arch)::INTEGER AS level,
    version,
    os_platform AS platform,
    os_arch AS arch,
    count(*) AS user_count
FROM {{installs_per_period}}
JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
GROUP BY type, CUBE (version, os_platform, os_arch)
