WITH results AS (FROM {allocate_costs_dry_run})
SELECT budget_line_item_id, budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, final_amount,
    is_allocated OR budget_line_item_id IN (SELECT source_line_id FROM results) AS is_allocated, false AS is_new
FROM budget_line_item
UNION ALL
SELECT NULL, budget_header_id, gl_account_id, target_cost_center_id, fiscal_period_id, allocated_amount, true, true
FROM results JOIN budget_line_item ON budget_line_item_id = source_line_id
