SELECT DISTINCT user_id, module FROM {{named_module_usage}} WHERE last_seen >= '2023-12-31'
