SELECT DISTINCT repo, path, 'delete' AS action, sha AS base_sha
FROM repo_files
JOIN {{managed_repos}} USING (repo)
WHERE path = 'package-lock.json'
