SELECT
    path,
    sha,
    CASE
        WHEN data IS NULL THEN 'undecodable'
        WHEN data = encode(body) THEN 'canonical'
        WHEN list_contains(list_transform(also_accepted, lambda text: encode(text)), data) THEN 'accepted'
        WHEN regexp_replace(try(decode(data)), '[ \t\r\n]', '', 'g') = regexp_replace(body, '[ \t\r\n]', '', 'g')
            THEN 'spacing'
        ELSE 'different'
    END AS verdict,
    count(*) AS repo_count,
    min(repo) AS example_repo
FROM {{file_bytes}}
JOIN file_templates USING (path)
JOIN {{managed_repos}} USING (repo)
GROUP BY ALL
