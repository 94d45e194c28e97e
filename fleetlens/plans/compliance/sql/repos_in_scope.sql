SELECT DISTINCT repo, default_branch
FROM repos
WHERE archived IS NOT TRUE AND regexp_matches(repo, '^plugin-(module|surface)-')
