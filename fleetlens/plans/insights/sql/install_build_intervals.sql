WITH marked AS (
    SELECT
        *,
        lag([app_build, os_release]) OVER (PARTITION BY user_id ORDER BY seen_at, checkin_id)
            IS DISTINCT FROM [app_build, os_release] AS is_change
    FROM {{usable_checkins}}
),
counted AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY user_id ORDER BY seen_at, checkin_id) AS seq FROM marked
)
SELECT
    user_id,
    seq,
    app_build,
    os_release,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to,
    count(*) AS checkins
FROM counted
GROUP BY user_id, seq, app_build, os_release
