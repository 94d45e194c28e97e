-- The sorted waits that the merge time quantiles summarise.
SELECT package, list_sort(list(date_diff('microsecond', created_at, merged_at) // 1000000)) AS waits
FROM {{bot_pull_requests}}
WHERE package IS NOT NULL AND merged_at >= created_at
GROUP BY ALL
