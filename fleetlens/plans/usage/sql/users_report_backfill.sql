WITH states AS (
    SELECT snapshot_date, type, app_name, app_build
    FROM {{usable_checkins}}
    JOIN {{snapshot_periods}} ON seen_at::DATE BETWEEN first_day AND snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, type, user_id ORDER BY seen_at DESC, checkin_id DESC) = 1
)
SELECT snapshot_date, type, version, count(*) AS user_count
FROM states
JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
WHERE app_name = 'main-app'
GROUP BY ALL
