WITH widths (report, width1, width2) AS (
    VALUES
        ('users', 64, NULL),
        ('modules', 64, NULL),
        ('platforms', 32, 16),
        ('platform_stats', 32, 64),
        ('surface_counts', 128, NULL),
        ('surface_totals', 128, NULL)
)
SELECT
    reports.*,
    list_filter(
        [
            CASE WHEN key1 IS NULL THEN 'key1_null' WHEN length(key1) > width1 THEN 'key1_long' END,
            CASE WHEN key2 IS NULL AND width2 > 0 THEN 'key2_null' WHEN length(key2) > width2 THEN 'key2_long' END,
            CASE WHEN n > 2147483647 THEN 'count_range' END
        ],
        lambda violation: violation IS NOT NULL
    ) AS violations
FROM {{stacked_reports}} AS reports
JOIN widths USING (report)
