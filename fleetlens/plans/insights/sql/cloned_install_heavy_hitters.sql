SELECT user_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM checkins
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY row_estimate * 100 >= total_rows
