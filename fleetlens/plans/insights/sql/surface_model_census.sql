WITH pairs AS (
    SELECT
        *,
        coalesce(
            nullif(trim(regexp_replace(lower(nfc_normalize(surface_description)), '[\t-\r ]+', ' ', 'g'), ' '), ''),
            'unknown'
        ) AS model,
        count(surface_description) OVER (PARTITION BY surface_description) AS alike
    FROM (SELECT DISTINCT * FROM surface_usage)
)
SELECT
    model,
    count(*) AS pairs,
    count(DISTINCT user_id) AS users,
    count(DISTINCT nullif(surface_serial, '')) AS serials,
    count(DISTINCT surface_description) AS spellings,
    first(surface_description ORDER BY alike DESC, surface_description) AS usual_spelling
FROM pairs
GROUP BY ALL
