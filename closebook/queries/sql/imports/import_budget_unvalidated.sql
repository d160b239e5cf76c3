SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, row_id, original_amount,
    coalesce(adjusted_amount, 0) AS adjusted_amount, spread_method_code
FROM import_row
SEMI JOIN gl_account USING (gl_account_id)
SEMI JOIN cost_center USING (cost_center_id)
SEMI JOIN fiscal_period USING (fiscal_period_id)
ANTI JOIN (FROM budget_line_item WHERE allocation_source_line_id IS NULL)
    USING (budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
WHERE import_source = 'TVP' AND original_amount IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
