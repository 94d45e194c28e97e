SELECT type, surface_description AS description, count(DISTINCT id) AS count
FROM surface_usage
JOIN {{periods}} ON last_seen >= since
GROUP BY ALL
