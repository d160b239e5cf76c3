WITH winners AS (FROM {merge_winners}),
changed AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, l.budget_line_item_id AS prior_line_id,
        if(w.is_stored, 'UPDATED', 'INSERTED') AS merge_action, w.original_amount, w.adjusted_amount, w.final_amount,
        w.spread_method_code, if(w.is_stored, l.source_system, 'BULK_IMPORT') AS source_system
    FROM winners w LEFT JOIN (FROM budget_line_item WHERE allocation_source_line_id IS NULL) l
        USING (budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
)
FROM changed
UNION ALL
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, budget_line_item_id, 'KEPT',
    original_amount, adjusted_amount, final_amount, spread_method_code, source_system
FROM budget_line_item l ANTI JOIN changed c ON c.prior_line_id = l.budget_line_item_id
WHERE budget_header_id IN (SELECT budget_header_id FROM import_row)
