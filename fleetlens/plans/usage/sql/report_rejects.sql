SELECT * FROM {{checked_reports}} WHERE len(violations) > 0
