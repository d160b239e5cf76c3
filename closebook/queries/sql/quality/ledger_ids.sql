SELECT 'fiscal_period' AS table_name, fiscal_period_id AS id FROM fiscal_period
UNION ALL SELECT 'gl_account', gl_account_id FROM gl_account
UNION ALL SELECT 'cost_center', cost_center_id FROM cost_center
UNION ALL SELECT 'budget_header', budget_header_id FROM budget_header
UNION ALL SELECT 'budget_line_item', budget_line_item_id FROM budget_line_item
UNION ALL SELECT 'allocation_rule', allocation_rule_id FROM allocation_rule
UNION ALL SELECT 'journal_header', journal_id FROM journal_header
