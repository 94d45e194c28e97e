WITH flagged AS (
    SELECT
        repo,
        repo IN (SELECT repo FROM repo_files WHERE path = '.manual-templates') AS opted_out,
        repo IN (SELECT repo FROM repo_files WHERE path = 'package-lock.json') AS has_lockfile
    FROM {{managed_repos}}
),
accepted AS (
    SELECT
        path,
        kind,
        list_transform([body] || coalesce(also_accepted, []), lambda text: to_base64(encode(text))) AS texts
    FROM file_templates
)
SELECT
    repo,
    count(texts) - count(sha) AS missing,
    count(sha) FILTER (kind = 'issue' AND list_contains(texts, unwrapped) IS NOT TRUE) AS drifted,
    opted_out,
    has_lockfile
FROM (SELECT *, unnest(if(opted_out, ['workflow'], ['workflow', 'issue'])) AS kind FROM flagged)
LEFT JOIN accepted USING (kind)
LEFT JOIN {{file_bytes}} USING (repo, path)
GROUP BY ALL
