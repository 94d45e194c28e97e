WITH calendar AS (
    SELECT day::DATE AS snapshot_date, unnest(['1day', '7day', '30day']) AS type
    FROM (SELECT unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY)) AS day FROM module_history)
),
counts AS (
    SELECT calendar.*, count(id) AS row_count, count(DISTINCT module) AS modules, count(DISTINCT ts) AS writes
    FROM calendar
    LEFT JOIN module_history ON ts::DATE = snapshot_date AND module_history.type = calendar.type
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN row_count = 0 THEN 'missing' WHEN row_count > modules THEN 'repeated' ELSE 'ok' END AS status,
    max(snapshot_date) FILTER (row_count > 0) OVER (PARTITION BY type ORDER BY snapshot_date) AS last_present
FROM counts
