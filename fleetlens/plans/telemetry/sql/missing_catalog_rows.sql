-- The rows that the catalogue gains, without their new ids.
WITH asked AS (
    SELECT entry.module_type, entry.module_name, unnest(['', entry.module_version]) AS module_version, received_at
    FROM (SELECT received_at, unnest(modules) AS entry FROM checkins)
)
SELECT module_type, module_name, module_version, min(received_at) AS first_received
FROM asked
ANTI JOIN known_modules USING (module_type, module_name, module_version)
WHERE module_type IS NOT NULL AND module_name <> '' AND module_version IS NOT NULL
GROUP BY ALL
