WITH above AS (
    SELECT h.*, a.parent_cost_center_id AS next_id
    FROM {hierarchy_closure} h JOIN cost_center a ON a.cost_center_id = h.ancestor_id
),
looping AS (SELECT descendant_id FROM above WHERE next_id = descendant_id),
broken AS (
    SELECT descendant_id AS cost_center_id,
        min(ancestor_id) FILTER (ancestor_id IN (FROM looping)) AS loop_anchor,
        arg_max(ancestor_id, distance) AS last_id
    FROM above GROUP BY descendant_id HAVING bool_and(next_id IS NOT NULL)
)
SELECT cost_center_id,
    CASE WHEN loop_anchor IS NULL THEN 'LOST_PARENT' WHEN cost_center_id IN (FROM looping) THEN 'ON_LOOP'
        ELSE 'BELOW_LOOP' END AS defect,
    coalesce(loop_anchor, last_id) AS anchor_id,
    count(budget_line_item_id) AS line_count, coalesce(sum(final_amount), 0) AS stranded_amount
FROM broken LEFT JOIN budget_line_item USING (cost_center_id)
GROUP BY cost_center_id, loop_anchor, last_id
