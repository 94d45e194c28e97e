WITH taken AS (
    SELECT app_build, id AS user_id FROM installs WHERE app_name = 'main-app'
    UNION ALL
    SELECT app_build, user_id FROM checkins WHERE app_name = 'main-app'
), builds AS (
    SELECT *, regexp_replace(build, '^([^+]+)\+[0-9]+-.+-([0-9a-f]{7})[0-9a-f]*$', '\1+\2') AS origin
    FROM (
        SELECT build, rule, version FROM {{build_labels}} WHERE build IN (SELECT app_build FROM taken)
        UNION
        SELECT app_build, 'alias', version FROM build_aliases
    )
    WHERE origin <> build
)
SELECT other.build AS app_build, other.version AS current_version,
    if(count(DISTINCT anchor.version) = 1, min(anchor.version), NULL) AS proposed_version,
    min(anchor.build) AS anchor_build, count(DISTINCT user_id) AS user_count
FROM builds AS other
JOIN builds AS anchor USING (origin)
JOIN taken ON taken.app_build = other.build
WHERE anchor.rule IN ('alias', 'stable') AND other.rule NOT IN ('alias', 'stable')
GROUP BY other.build, other.version
