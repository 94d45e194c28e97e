SELECT type, module, count(DISTINCT user_id) AS user_count
FROM {{named_module_usage}}
JOIN {{periods}} ON last_seen >= since
GROUP BY ALL
