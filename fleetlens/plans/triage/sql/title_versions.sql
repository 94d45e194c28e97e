SELECT
    id,
    title,
    nullif(regexp_extract(lower(title), 'bump (.+) ([0-9].+) to ([0-9].+)', 2), '') AS from_version,
    nullif(regexp_extract(lower(title), 'bump (.+) ([0-9].+) to ([0-9].+)', 3), '') AS to_version
FROM {{current_items}}
