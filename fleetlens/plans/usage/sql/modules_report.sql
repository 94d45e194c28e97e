SELECT type, module, coalesce(user_count, 0) AS user_count
FROM (SELECT module, unnest(['1day', '7day', '30day']) AS type FROM {{module_names}})
LEFT JOIN {{users_by_used_module}} USING (type, module)
