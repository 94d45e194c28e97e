SELECT module, surface_description AS description, count(DISTINCT user_id) AS user_count, user_count / users AS share
FROM {{module_users}}
JOIN {{users_per_module}} USING (module)
JOIN surface_usage USING (user_id)
WHERE last_seen >= '2023-12-31' AND surface_description IS NOT NULL
GROUP BY module, description, users
