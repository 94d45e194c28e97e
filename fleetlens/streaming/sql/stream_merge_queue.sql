SELECT id, repo, number, from_version, to_version, updated_at FROM {{item_outcomes}} WHERE outcome = 'merge'
