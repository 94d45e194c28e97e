SELECT DISTINCT
    repo,
    path,
    sha,
    regexp_replace(content, '\s', '', 'g') AS unwrapped,
    from_base64(
        if(regexp_full_match(unwrapped, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'), unwrapped, NULL)
    ) AS data
FROM repo_files
