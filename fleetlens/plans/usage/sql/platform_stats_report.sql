SELECT type, platform, release_group, count(*) AS user_count
FROM {{installs_per_period}}
JOIN {{install_release_groups}} USING (id)
GROUP BY ALL
