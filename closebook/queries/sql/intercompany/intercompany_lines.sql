SELECT budget_line_item_id AS line_id, budget_header_id, split_part(cost_center_code, '-', 1) AS entity_code,
    gl_account_id, consolidation_account_id AS partner_account_id, fiscal_period_id, coalesce(final_amount, 0) AS amount
FROM budget_line_item JOIN budget_header USING (budget_header_id) JOIN cost_center USING (cost_center_id)
JOIN gl_account USING (gl_account_id)
WHERE intercompany_flag AND consolidation_account_id IS NOT NULL
