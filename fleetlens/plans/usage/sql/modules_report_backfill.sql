SELECT snapshot_date, type, module, count(DISTINCT user_id) AS user_count
FROM {{reported_modules}}
JOIN {{snapshot_periods}} ON day BETWEEN first_day AND snapshot_date
GROUP BY ALL
