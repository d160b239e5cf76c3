WITH live AS (SELECT cost_center_id FROM {hierarchy_explode}),
totals AS (
    SELECT budget_header_id, ancestor_id AS cost_center_id,
        sum(final_amount) FILTER (distance = 0) AS own, sum(final_amount) AS subtree
    FROM budget_line_item l JOIN live USING (cost_center_id)
    JOIN {hierarchy_closure} h ON h.descendant_id = l.cost_center_id
    GROUP BY budget_header_id, ancestor_id
)
SELECT budget_header_id, cost_center_id, coalesce(own, 0) AS own_amount, coalesce(subtree, 0) AS subtree_amount
FROM (SELECT budget_header_id, unnest((SELECT list(cost_center_id) FROM live)) AS cost_center_id FROM budget_header)
LEFT JOIN totals USING (budget_header_id, cost_center_id)
