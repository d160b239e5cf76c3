WITH pointers (table_name, row_id, column_name, referred_table, missing_id) AS (
    SELECT 'cost_center', cost_center_id, 'parent_cost_center_id', 'cost_center', parent_cost_center_id FROM cost_center
    UNION ALL
    SELECT 'gl_account', gl_account_id, 'parent_account_id', 'gl_account', parent_account_id FROM gl_account
    UNION ALL
    SELECT 'budget_header', budget_header_id,
        unnest(['start_period_id', 'end_period_id', 'base_budget_header_id']),
        unnest(['fiscal_period', 'fiscal_period', 'budget_header']),
        unnest([start_period_id, end_period_id, base_budget_header_id])
    FROM budget_header
    UNION ALL
    SELECT 'budget_line_item', budget_line_item_id,
        unnest([
            'budget_header_id', 'gl_account_id', 'cost_center_id', 'fiscal_period_id', 'allocation_source_line_id'
        ]),
        unnest(['budget_header', 'gl_account', 'cost_center', 'fiscal_period', 'budget_line_item']),
        unnest([budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, allocation_source_line_id])
    FROM budget_line_item
    UNION ALL
    SELECT 'allocation_rule', allocation_rule_id,
        unnest(['source_cost_center_id', 'depends_on_rule_id']),
        unnest(['cost_center', 'allocation_rule']),
        unnest([source_cost_center_id, depends_on_rule_id])
    FROM allocation_rule
    UNION ALL
    SELECT 'journal_header', journal_id,
        unnest(['budget_header_id', 'fiscal_period_id', 'reversal_period_id', 'reversed_from_journal_id']),
        unnest(['budget_header', 'fiscal_period', 'fiscal_period', 'journal_header']),
        unnest([budget_header_id, fiscal_period_id, reversal_period_id, reversed_from_journal_id])
    FROM journal_header
    UNION ALL
    SELECT 'journal_line', journal_line_id,
        unnest(['journal_id', 'gl_account_id', 'cost_center_id', 'allocation_rule_id']),
        unnest(['journal_header', 'gl_account', 'cost_center', 'allocation_rule']),
        unnest([journal_id, gl_account_id, cost_center_id, allocation_rule_id])
    FROM journal_line
)
SELECT p.table_name, row_id, column_name, missing_id
FROM pointers p ANTI JOIN {ledger_ids} known ON known.table_name = p.referred_table AND known.id = p.missing_id
WHERE missing_id IS NOT NULL
