WITH RECURSIVE walk AS (
    SELECT cost_center_id, parent_cost_center_id AS next_id, [cost_center_name] AS names FROM cost_center
    UNION ALL
    SELECT w.cost_center_id, c.parent_cost_center_id, list_prepend(c.cost_center_name, names)
    FROM walk w JOIN cost_center c ON c.cost_center_id = w.next_id
    WHERE len(names) < 20
),
paths AS (SELECT cost_center_id, arg_max(names, len(names)) AS names FROM walk GROUP BY ALL)
SELECT journal_line_id, cost_center_id, array_to_string(names, ' > ') AS hierarchy_path,
    array_to_string(names, '/') AS export_path
FROM journal_line LEFT JOIN paths USING (cost_center_id)
