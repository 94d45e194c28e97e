WITH versions AS (
    SELECT
        id AS module_id,
        module_name AS module,
        module_version AS version,
        string_split(if(regexp_full_match(version, '[0-9]{1,9}(\.[0-9]{1,9}){2}'), version, NULL), '.')::INTEGER[]
            AS numbers,
        numbers < max(numbers) OVER (PARTITION BY module) AS outdated
    FROM known_modules
    WHERE module_type = 'CONNECTION' AND module_name <> '' AND module_version <> ''
),
running AS (
    SELECT *
    FROM module_usage
    JOIN versions USING (module_id)
    WHERE user_id IS NOT NULL AND last_seen >= '2023-12-31'
    QUALIFY row_number() OVER (PARTITION BY user_id, module ORDER BY last_seen DESC, module_id DESC) = 1
)
SELECT module, version, count(*) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY module) AS share, outdated
FROM running
GROUP BY module, version, outdated
