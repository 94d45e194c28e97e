SELECT * FROM {{candidates}} ORDER BY updated_at DESC, repository_url, number, id LIMIT 100
