-- The first day of each period on each snapshot date of the check-in log.
SELECT snapshot_date::DATE AS snapshot_date, type, snapshot_date::DATE - days AS first_day
FROM (
    SELECT *, unnest(generate_series(DATE '2023-12-04', DATE '2024-02-04', INTERVAL 1 DAY)) AS snapshot_date
    FROM {{periods}}
)
