SELECT *, nullif(regexp_extract(lower(title), 'bump ([^ ]+) from ', 1), '') AS package
FROM {{current_items}}
WHERE is_pr AND owner = 'acme' AND author.login = 'bot[bot]'
