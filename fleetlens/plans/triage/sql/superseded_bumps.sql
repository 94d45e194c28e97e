SELECT
    id,
    repository_url,
    package,
    first(id) OVER newest_first AS winner_id,
    first(merged_at IS NOT NULL) OVER newest_first AS winner_merged
FROM {{bot_pull_requests}}
WHERE package IS NOT NULL AND (state = 'open' OR merged_at IS NOT NULL)
WINDOW newest_first AS (PARTITION BY repository_url, package ORDER BY number DESC, id DESC)
QUALIFY state = 'open' AND id <> winner_id
