SELECT * EXCLUDE (violations), TIMESTAMP '2024-01-30 23:59:59' AS ts FROM {{checked_reports}} WHERE len(violations) = 0
