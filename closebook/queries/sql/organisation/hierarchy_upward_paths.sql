WITH RECURSIVE walk AS (
    SELECT cost_center_id, parent_cost_center_id AS next_id, cost_center_name AS path, 1 AS name_count
    FROM cost_center
    UNION ALL
    SELECT w.cost_center_id, c.parent_cost_center_id, c.cost_center_name || ' > ' || w.path, w.name_count + 1
    FROM walk w JOIN cost_center c ON c.cost_center_id = w.next_id
    WHERE w.name_count < 20
)
SELECT cost_center_id, arg_max(path, name_count) AS hierarchy_path, coalesce(max(name_count), 0) AS name_count
FROM (SELECT cost_center_id FROM cost_center UNION SELECT cost_center_id FROM budget_line_item)
LEFT JOIN walk USING (cost_center_id)
GROUP BY cost_center_id
