SELECT *, TIMESTAMP '2024-01-30 23:59:59' AS ts, DATE '2024-01-30' AS snapshot_date
FROM {{users_report}}
WHERE length(version) <= 64
