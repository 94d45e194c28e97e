SELECT type, left(description, 128) AS description, count FROM {{surfaces_by_period}}
