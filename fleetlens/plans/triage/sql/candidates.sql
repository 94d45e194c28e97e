SELECT id, repository_url, number, title, updated_at
FROM {{current_items}}
WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'acme' AND author.app = 'bot'
