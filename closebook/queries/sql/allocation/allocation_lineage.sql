WITH RECURSIVE walk AS (
    SELECT budget_line_item_id, allocation_source_line_id AS next_id, cost_center_id, [budget_line_item_id] AS seen
    FROM budget_line_item WHERE allocation_source_line_id IS NOT NULL
    UNION ALL
    SELECT w.budget_line_item_id, l.allocation_source_line_id, l.cost_center_id, list_append(seen, w.next_id)
    FROM walk w JOIN budget_line_item l ON l.budget_line_item_id = w.next_id WHERE NOT list_contains(seen, w.next_id)
)
SELECT budget_line_item_id,
    CASE WHEN next_id IS NULL THEN 'TRACED' WHEN list_contains(seen, next_id) THEN 'LOOP' ELSE 'BROKEN' END
        AS trace_status,
    if(next_id IS NULL, seen[-1], NULL) AS origin_line_id,
    if(next_id IS NULL, cost_center_id, NULL) AS origin_cost_center_id,
    if(next_id IS NULL, len(seen) - 1, NULL)::INT AS hop_count
FROM walk QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY budget_line_item_id)
