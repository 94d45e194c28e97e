SELECT *, regexp_extract(repository_url, '[^/]*$') AS repo
FROM pull_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
