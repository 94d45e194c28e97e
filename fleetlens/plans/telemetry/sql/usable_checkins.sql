SELECT DISTINCT ON (checkin_id) * FROM checkins WHERE user_id IS NOT NULL AND seen_at IS NOT NULL
