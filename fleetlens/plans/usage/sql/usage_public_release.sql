WITH labelled AS (
    SELECT version, platform, coalesce(os_arch, 'null') AS arch, release_group
    FROM installs
    JOIN {{install_versions}} USING (id)
    JOIN {{install_release_groups}} USING (id)
    WHERE app_name = 'main-app' AND updated_at >= TIMESTAMP '2023-12-31'
), level0 AS (
    SELECT *, IF(count(*) OVER (PARTITION BY version, platform, arch, release_group) >= 5, 0, 1) AS level FROM labelled
), level1 AS (
    SELECT * REPLACE (level + (count(*) OVER (PARTITION BY level, version, platform, arch) < 5)::INTEGER AS level)
    FROM level0
), level2 AS (
    SELECT * REPLACE (level + (count(*) OVER (PARTITION BY level, version, platform) < 5)::INTEGER AS level)
    FROM level1
), level3 AS (
    SELECT * REPLACE (level + (count(*) OVER (PARTITION BY level, version) < 5)::INTEGER AS level)
    FROM level2
)
SELECT
    level,
    IF(level < 4, version, NULL) AS version,
    IF(level < 3, platform, NULL) AS platform,
    IF(level < 2, arch, NULL) AS arch,
    IF(level < 1, release_group, NULL) AS release_group,
    count(*) AS user_count
FROM level3
GROUP BY ALL
HAVING count(*) >= 5
