WITH bumps AS (SELECT created_at::DATE AS created, closed_at::DATE AS ended, merged_at FROM {{bot_pull_requests}}),
calendar AS (
    SELECT unnest(generate_series(min(created), max(greatest(created, ended)), INTERVAL 1 DAY))::DATE AS day FROM bumps
)
SELECT
    day,
    count(*) FILTER (created = day) AS opened,
    count(*) FILTER (ended = day) AS closed,
    count(merged_at) FILTER (ended = day) AS merged,
    count(*) FILTER (created <= day AND (ended IS NULL OR ended > day)) AS backlog
FROM calendar
JOIN bumps ON least(created, ended) <= day
GROUP BY ALL
