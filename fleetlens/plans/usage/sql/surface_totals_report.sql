SELECT left(description, 128) AS description, count FROM {{surfaces_all_time}}
