SELECT
    repo,
    path,
    CASE
        WHEN sha IS NULL THEN 'create'
        WHEN data IS NULL THEN 'error'
        WHEN NOT list_contains(list_transform([body] || coalesce(also_accepted, []), lambda text: encode(text)), data)
            THEN 'update'
    END AS action,
    if(action = 'error', NULL, body) AS payload,
    sha AS base_sha
FROM (SELECT repo, 'issue' AS kind FROM {{synced_template_repos}})
JOIN file_templates USING (kind)
LEFT JOIN {{file_bytes}} USING (repo, path)
WHERE action IS NOT NULL
