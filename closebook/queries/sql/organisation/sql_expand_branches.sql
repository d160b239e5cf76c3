WITH RECURSIVE live AS (
    FROM cost_center
    WHERE coalesce(effective_from_date <= DATE '2026-06-30', true)
        AND coalesce(effective_to_date >= DATE '2026-06-30', true)
),
tree AS (
    SELECT cost_center_id AS root_cost_center_id, cost_center_id, cost_center_code, cost_center_name,
        parent_cost_center_id, 0 AS hierarchy_level, cost_center_name AS hierarchy_path,
        printf('%010d', cost_center_id) AS sort_path,
        coalesce(allocation_weight, 1)::DECIMAL(18, 10) AS cumulative_weight
    FROM live
    UNION ALL
    SELECT root_cost_center_id, c.cost_center_id, c.cost_center_code, c.cost_center_name, c.parent_cost_center_id,
        hierarchy_level + 1, hierarchy_path || ' > ' || c.cost_center_name,
        sort_path || printf('/%010d', c.cost_center_id),
        try_cast(round(cumulative_weight::DECIMAL(28, 10) * coalesce(c.allocation_weight, 1), 10) AS DECIMAL(18, 10))
    FROM tree t JOIN live c ON c.parent_cost_center_id = t.cost_center_id
    WHERE hierarchy_level < 10 AND c.cost_center_id != root_cost_center_id
)
SELECT *,
    (
        SELECT count(*) FROM tree c
        WHERE c.root_cost_center_id = t.root_cost_center_id AND c.parent_cost_center_id = t.cost_center_id
    ) AS child_count,
    NOT EXISTS (FROM cost_center c WHERE c.parent_cost_center_id = t.cost_center_id) AS is_leaf
FROM tree t
