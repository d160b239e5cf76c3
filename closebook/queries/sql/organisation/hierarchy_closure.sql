WITH RECURSIVE walk AS (
    SELECT cost_center_id AS ancestor_id, cost_center_id AS descendant_id, parent_cost_center_id AS next_id,
        [cost_center_id] AS seen
    FROM cost_center
    UNION ALL
    SELECT c.cost_center_id, w.descendant_id, c.parent_cost_center_id, list_append(w.seen, c.cost_center_id)
    FROM walk w JOIN cost_center c ON c.cost_center_id = w.next_id
    WHERE NOT list_contains(w.seen, c.cost_center_id)
)
SELECT ancestor_id, descendant_id, (len(seen) - 1)::INT AS distance FROM walk
