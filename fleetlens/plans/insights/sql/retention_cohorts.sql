WITH members AS (
    SELECT
        id AS user_id,
        date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM installs
    WHERE app_name = 'main-app' AND created_at IS NOT NULL
)
SELECT
    cohort_week,
    ((seen_at::DATE - cohort_week) // 7)::INTEGER AS week_offset,
    cohort_size,
    count(DISTINCT user_id) AS active,
    active / cohort_size AS retention
FROM members
JOIN checkins USING (user_id)
WHERE seen_at >= cohort_week
GROUP BY cohort_week, week_offset, cohort_size
