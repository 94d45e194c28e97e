SELECT module, count(*) AS users FROM {{module_users}} GROUP BY ALL
