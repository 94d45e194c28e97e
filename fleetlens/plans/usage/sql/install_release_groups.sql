SELECT
    id,
    os_platform,
    os_release,
    coalesce(os_platform, 'null') AS platform,
    CASE
        WHEN os_platform = 'linux' AND regexp_matches(os_release, '^[0-9]+\.[0-9]+')
            THEN regexp_extract(os_release, '^[0-9]+\.[0-9]+')
        ELSE coalesce(os_release, 'null')
    END AS release_group
FROM installs
