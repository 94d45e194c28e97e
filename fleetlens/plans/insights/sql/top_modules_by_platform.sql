WITH active AS (
    SELECT id AS user_id, os_platform AS platform, os_arch AS arch, count(*) OVER (PARTITION BY platform, arch) AS size
    FROM installs
    WHERE app_name = 'main-app' AND updated_at >= '2023-12-31'
)
SELECT
    platform,
    arch,
    (row_number() OVER (PARTITION BY platform, arch ORDER BY count(*) DESC, module))::INTEGER AS rank,
    module,
    count(*) AS user_count,
    count(*) / size AS share
FROM active
JOIN {{module_users}} USING (user_id)
GROUP BY platform, arch, module, size
QUALIFY rank <= 10
