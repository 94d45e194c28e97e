SELECT surface_description AS description, count(DISTINCT id) AS count FROM surface_usage GROUP BY ALL
