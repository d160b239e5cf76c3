WITH RECURSIVE tree AS (
    SELECT cost_center_id, parent_cost_center_id, 0 AS hierarchy_level, cost_center_name AS hierarchy_path,
        printf('%010d', cost_center_id) AS sort_path,
        coalesce(allocation_weight, 1)::DECIMAL(18, 10) AS cumulative_weight
    FROM cost_center WHERE parent_cost_center_id IS NULL
    UNION ALL
    SELECT c.cost_center_id, c.parent_cost_center_id, t.hierarchy_level + 1,
        t.hierarchy_path || ' > ' || c.cost_center_name, t.sort_path || printf('/%010d', c.cost_center_id),
        try_cast(round(t.cumulative_weight::DECIMAL(28, 10) * coalesce(c.allocation_weight, 1), 10) AS DECIMAL(18, 10))
    FROM tree t JOIN cost_center c ON c.parent_cost_center_id = t.cost_center_id
    WHERE t.hierarchy_level < 10 AND c.is_active
        AND coalesce(c.effective_from_date <= DATE '2026-06-30', true)
        AND coalesce(c.effective_to_date >= DATE '2026-06-30', true)
)
SELECT * EXCLUDE (parent_cost_center_id),
    (SELECT count(*) FROM tree c WHERE c.parent_cost_center_id = t.cost_center_id) AS child_count,
    NOT EXISTS (FROM cost_center c WHERE c.parent_cost_center_id = t.cost_center_id AND c.is_active) AS is_leaf
FROM tree t
