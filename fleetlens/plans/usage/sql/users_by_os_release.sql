SELECT type, os_platform, os_release, count(*) AS user_count FROM {{installs_per_period}} GROUP BY ALL
