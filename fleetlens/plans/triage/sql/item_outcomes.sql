-- Every current item with the decision on its title and the first test of the triage that it fails.
WITH bumps AS {{title_versions}},
texts AS (
    SELECT DISTINCT version, regexp_replace(version, '[\s\pZ]+$', '') AS trimmed
    FROM (SELECT unnest([from_version, to_version]) AS version FROM bumps)
),
valid AS (
    SELECT version, string_split(regexp_extract(trimmed, '^[0-9]+\.[0-9]+\.[0-9]+'), '.') AS numbers
    FROM texts
    WHERE length(trimmed) <= 256
        AND regexp_full_match(
            trimmed,
            '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){2}(-[0-9a-z-]+(\.[0-9a-z-]+)*)?(\+[0-9a-z-]+(\.[0-9a-z-]+)*)?'
        )
        AND NOT regexp_matches(trimmed, '^[0-9.]+-([^+]*\.)?0[0-9]+([.+]|$)')
        AND list_max(try_cast(numbers AS DOUBLE[])) < 2 ** 53
)
SELECT
    items.*,
    from_version,
    to_version,
    CASE
        WHEN from_version IS NULL THEN 'no_match'
        WHEN old.version IS NULL OR new.version IS NULL THEN 'invalid'
        WHEN old.numbers[1] = new.numbers[1] AND old.numbers[1] <> '0' THEN 'merge'
        WHEN old.numbers[:2] = new.numbers[:2] THEN 'merge'
        ELSE 'breaking'
    END AS decision,
    CASE
        WHEN NOT is_pr THEN 'not_pr'
        WHEN state <> 'open' THEN 'not_open'
        WHEN repo_archived IS NOT FALSE THEN 'archived'
        WHEN owner <> 'acme' THEN 'other_owner'
        WHEN (author.app = 'bot' AND author.login = 'bot[bot]') IS NOT TRUE THEN 'other_author'
        WHEN NOT regexp_matches(repo, '^plugin-(module|surface)-') THEN 'other_repo'
        WHEN contains(lower(items.title), '@plugin/base') THEN 'excluded'
        ELSE decision
    END AS outcome
FROM {{current_items}} AS items
JOIN bumps USING (id)
LEFT JOIN valid AS old ON old.version = from_version
LEFT JOIN valid AS new ON new.version = to_version
