WITH uses AS (SELECT *, count(*) OVER (PARTITION BY module) AS users FROM {{module_users}})
SELECT
    a.module AS module_a,
    b.module AS module_b,
    count(*) AS users_both,
    a.users AS users_a,
    b.users AS users_b,
    users_both / (users_a + users_b - users_both) AS jaccard,
    users_both * (SELECT count(DISTINCT user_id) FROM uses) / (users_a * users_b) AS lift
FROM uses AS a
JOIN uses AS b ON a.user_id = b.user_id AND a.module < b.module
GROUP BY module_a, module_b, users_a, users_b
HAVING users_both >= 5
