SELECT
    version,
    day,
    count(*) AS new_users,
    (sum(count(*)) OVER (PARTITION BY version ORDER BY day))::BIGINT AS total_users,
    total_users / sum(count(*)) OVER (PARTITION BY version) AS reached
FROM (SELECT user_id, version, min(seen_at)::DATE AS day FROM {{release_checkins}} GROUP BY ALL)
GROUP BY version, day
