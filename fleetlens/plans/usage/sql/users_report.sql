SELECT type, version, sum(user_count)::BIGINT AS user_count FROM {{users_by_build}} GROUP BY ALL
