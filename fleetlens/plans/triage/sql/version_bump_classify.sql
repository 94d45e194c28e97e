SELECT id, from_version, to_version, decision FROM {{item_outcomes}} WHERE is_pr
