WITH RECURSIVE tree AS (
    SELECT cost_center_id, parent_cost_center_id, cost_center_name, 0 AS hierarchy_level,
        cost_center_name AS hierarchy_path
    FROM cost_center WHERE parent_cost_center_id IS NULL
    UNION ALL
    SELECT c.cost_center_id, c.parent_cost_center_id, c.cost_center_name, t.hierarchy_level + 1,
        t.hierarchy_path || ' > ' || c.cost_center_name
    FROM tree t JOIN cost_center c ON c.parent_cost_center_id = t.cost_center_id
)
SELECT *, NOT EXISTS (FROM cost_center c WHERE c.parent_cost_center_id = tree.cost_center_id) AS is_leaf FROM tree
