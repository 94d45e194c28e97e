WITH ordered AS (
    SELECT *, lag(checkin_id) OVER (PARTITION BY user_id ORDER BY seen_at, checkin_id) AS earlier_id
    FROM {{usable_checkins}}
    WHERE modules IS NOT NULL
), reported AS (
    SELECT checkin_id, entry.module_name AS module, list_sort(list_distinct(list(entry.module_version))) AS versions
    FROM (SELECT checkin_id, unnest(modules) AS entry FROM ordered)
    WHERE entry.module_type = 'CONNECTION' AND entry.module_name <> ''
    GROUP BY ALL
), earlier AS (
    SELECT ordered.checkin_id, module, versions FROM ordered JOIN reported ON reported.checkin_id = earlier_id
)
SELECT checkin_id, module, user_id, seen_at,
    CASE WHEN earlier.versions IS NULL THEN 'added' WHEN reported.versions IS NULL THEN 'removed' ELSE 'version' END
        AS change,
    earlier.versions AS old_versions, reported.versions AS new_versions
FROM earlier
FULL JOIN reported USING (checkin_id, module)
JOIN ordered USING (checkin_id)
WHERE earlier_id IS NOT NULL AND earlier.versions IS DISTINCT FROM reported.versions
