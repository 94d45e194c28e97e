-- The label and rule of every build in the installs and check-ins.
WITH matches AS (
    SELECT
        app_build,
        version AS alias,
        regexp_extract(app_build, '^(.+)\+([0-9]+)-stable-(.+)', 1) AS stable,
        regexp_extract(app_build, '^[0-9]+.[0-9]+.[0-9]+') AS numbers
    FROM (SELECT app_build FROM installs UNION SELECT app_build FROM checkins)
    LEFT JOIN build_aliases USING (app_build)
)
SELECT
    app_build AS build,
    CASE
        WHEN alias IS NOT NULL THEN 'alias'
        WHEN stable[:2] IN ('3.', '4.', '5.', '6.') THEN 'stable'
        WHEN numbers <> '' THEN 'numeric'
        ELSE 'other'
    END AS rule,
    CASE rule
        WHEN 'alias' THEN alias
        WHEN 'stable' THEN stable || if(contains(stable, '-'), '', '-stable')
        WHEN 'numeric' THEN numbers
        ELSE 'other'
    END AS version
FROM matches
