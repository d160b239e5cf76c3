WITH measured AS (
    SELECT cost_center_id, parent_cost_center_id, unnest(['HEADCOUNT', 'EQUAL']) AS basis,
        unnest([if(is_active, allocation_weight, 0), 1]) AS measure, unnest([child_weight, child_count]) AS whole
    FROM cost_center LEFT JOIN {active_children} ON source_id = parent_cost_center_id
    WHERE parent_cost_center_id IN (SELECT cost_center_id FROM cost_center)
)
SELECT cost_center_id AS target_cost_center_id, parent_cost_center_id AS source_cost_center_id,
    max(factor) FILTER (basis = 'HEADCOUNT') AS headcount_factor, max(factor) FILTER (basis = 'EQUAL') AS equal_factor
FROM (SELECT *, {exact_factor} AS factor FROM measured) GROUP BY ALL
