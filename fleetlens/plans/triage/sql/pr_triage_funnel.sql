SELECT outcome, count(*) AS item_count, count(DISTINCT repository_url) AS repo_count, min(created_at) AS oldest
FROM {{item_outcomes}}
GROUP BY ALL
