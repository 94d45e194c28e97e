SELECT id, repo, number, title, from_version, to_version, decision FROM {{item_outcomes}} WHERE outcome = decision
