-- Each period with its length and its start on 2024-01-30.
SELECT type, days, TIMESTAMP '2024-01-30' - to_days(days) AS since
FROM (VALUES ('1day', 1), ('7day', 7), ('30day', 30)) AS periods (type, days)
