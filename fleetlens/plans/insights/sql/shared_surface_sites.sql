WITH RECURSIVE links AS (
    SELECT DISTINCT one.user_id AS user_id, other.user_id AS peer
    FROM surface_usage AS one
    JOIN surface_usage AS other USING (surface_serial)
    WHERE trim(surface_serial, '0') <> '' AND one.user_id <> other.user_id
),
reached (origin, user_id) AS (
    SELECT user_id, user_id FROM surface_usage WHERE user_id IS NOT NULL
    UNION
    SELECT origin, peer FROM reached JOIN links USING (user_id)
)
SELECT origin AS user_id, min(reached.user_id) AS site_id, count(*) AS site_size FROM reached GROUP BY origin
