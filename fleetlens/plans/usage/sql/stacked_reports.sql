SELECT 'users' AS report, type, version AS key1, NULL::VARCHAR AS key2, user_count AS n FROM {{users_report}}
UNION ALL
SELECT 'modules', type, module, NULL, user_count FROM {{modules_report}}
UNION ALL
SELECT 'platforms', type, platform, arch, user_count FROM {{platforms_report}}
UNION ALL
SELECT 'platform_stats', type, platform, release_group, user_count FROM {{platform_stats_report}}
UNION ALL
SELECT 'surface_counts', type, description, NULL, count FROM {{surface_counts_report}}
UNION ALL
SELECT 'surface_totals', NULL, description, NULL, count FROM {{surface_totals_report}}
