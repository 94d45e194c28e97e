SELECT id, repository_url, number, title, updated_at, repo FROM {{item_outcomes}} WHERE outcome = decision
