SELECT DISTINCT user_id, seen_at::DATE AS day, entry.module_name AS module
FROM (SELECT user_id, seen_at, unnest(modules) AS entry FROM {{usable_checkins}})
WHERE entry.module_type = 'CONNECTION' AND entry.module_name <> ''
