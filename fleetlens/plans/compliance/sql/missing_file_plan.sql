SELECT repo, path, 'create' AS action, body AS payload
FROM (SELECT repo, 'workflow' AS kind FROM {{managed_repos}})
JOIN file_templates USING (kind)
ANTI JOIN repo_files USING (repo, path)
