SELECT module_id, user_id, last_seen, module
FROM module_usage
JOIN {{module_catalog}} USING (module_id)
WHERE user_id IS NOT NULL
