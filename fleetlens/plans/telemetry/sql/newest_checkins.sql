SELECT * FROM {{usable_checkins}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seen_at DESC, checkin_id DESC) = 1
