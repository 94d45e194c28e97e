SELECT user_id, seen_at, checkin_id, version
FROM {{usable_checkins}}
JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
WHERE app_name = 'main-app'
