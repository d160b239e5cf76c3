WITH keyed (table_name, id, business_key) AS (
    SELECT 'fiscal_period', fiscal_period_id, json_array(fiscal_year, fiscal_month) FROM fiscal_period
    UNION ALL SELECT 'gl_account', gl_account_id, json_array(account_number) FROM gl_account
    UNION ALL SELECT 'cost_center', cost_center_id, json_array(cost_center_code) FROM cost_center
    UNION ALL SELECT 'budget_header', budget_header_id, json_array(budget_code, fiscal_year, version_number)
        FROM budget_header
    UNION ALL SELECT 'allocation_rule', allocation_rule_id, json_array(rule_code) FROM allocation_rule
    UNION ALL SELECT 'journal_header', journal_id, json_array(journal_number) FROM journal_header
    UNION ALL SELECT 'journal_line', journal_line_id, json_array(journal_id, line_number) FROM journal_line
    UNION ALL SELECT 'budget_line_item', budget_line_item_id,
            json_array(budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
        FROM budget_line_item WHERE allocation_source_line_id IS NULL
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed GROUP BY table_name, business_key HAVING count(*) > 1
