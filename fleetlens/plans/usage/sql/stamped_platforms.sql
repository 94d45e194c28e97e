SELECT *, TIMESTAMP '2024-01-30 23:59:59' AS ts FROM {{platforms_report}}
