SELECT DISTINCT
    checkin_id,
    CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN seen_at IS NULL THEN 'no_time'
        WHEN seen_at > received_at THEN 'future'
        ELSE 'ok'
    END AS status,
    user_id,
    seen_at,
    received_at::DATE AS received_date,
    len(modules)::INTEGER AS module_count,
    len(surfaces)::INTEGER AS surface_count
FROM checkins
