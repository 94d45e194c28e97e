SELECT type, os_platform AS platform, os_arch AS arch, count(*) AS user_count FROM {{installs_per_period}} GROUP BY ALL
