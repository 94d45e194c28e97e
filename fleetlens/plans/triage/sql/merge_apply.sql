SELECT
    id,
    if(outcome = 'merge', 'closed', state) AS state,
    if(outcome = 'merge', TIMESTAMP '2024-01-30 23:59:59', updated_at) AS updated_at,
    if(outcome = 'merge', TIMESTAMP '2024-01-30 23:59:59', closed_at) AS closed_at,
    if(outcome = 'merge', TIMESTAMP '2024-01-30 23:59:59', merged_at) AS merged_at,
    outcome = 'merge' AS merged_now
FROM {{item_outcomes}}
