SELECT budget_header_id, ancestor_id AS cost_center_id, sum(final_amount) AS amount
FROM budget_line_item l JOIN {hierarchy_closure} h ON h.descendant_id = l.cost_center_id
GROUP BY budget_header_id, ancestor_id
