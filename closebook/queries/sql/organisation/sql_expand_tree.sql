WITH RECURSIVE tree AS (
    SELECT as_of_date, max_depth, cost_center_id, cost_center_code, cost_center_name, parent_cost_center_id,
        0 AS hierarchy_level, cost_center_name AS hierarchy_path, printf('%010d', cost_center_id) AS sort_path,
        coalesce(allocation_weight, 1)::DECIMAL(18, 10) AS cumulative_weight
    FROM cost_center, unnest([DATE '2025-12-31', DATE '2026-12-31']) days(as_of_date), unnest([3, 20]) depths(max_depth)
    WHERE parent_cost_center_id IS NULL
    UNION ALL
    SELECT as_of_date, max_depth, c.cost_center_id, c.cost_center_code, c.cost_center_name, c.parent_cost_center_id,
        hierarchy_level + 1, hierarchy_path || ' > ' || c.cost_center_name,
        sort_path || printf('/%010d', c.cost_center_id),
        try_cast(round(cumulative_weight::DECIMAL(28, 10) * coalesce(c.allocation_weight, 1), 10) AS DECIMAL(18, 10))
    FROM tree t JOIN cost_center c ON c.parent_cost_center_id = t.cost_center_id
    WHERE hierarchy_level < max_depth AND c.is_active
        AND coalesce(c.effective_from_date <= as_of_date, true) AND coalesce(c.effective_to_date >= as_of_date, true)
)
SELECT *,
    (
        SELECT count(*) FROM tree c
        WHERE c.as_of_date = t.as_of_date AND c.max_depth = t.max_depth AND c.parent_cost_center_id = t.cost_center_id
    ) AS child_count,
    NOT EXISTS (FROM cost_center c WHERE c.parent_cost_center_id = t.cost_center_id AND c.is_active) AS is_leaf
FROM tree t
