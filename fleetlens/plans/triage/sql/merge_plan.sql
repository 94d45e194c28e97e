SELECT * FROM {{merge_plan_all}} WHERE id IN (SELECT id FROM {{newest_candidates}})
