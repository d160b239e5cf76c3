WITH controls (table_name, row_count, control) AS (
    SELECT 'fiscal_period', count(*), count(*) FILTER (is_closed) FROM fiscal_period
    UNION ALL SELECT 'gl_account', count(*), sum(coalesce(account_level, 1))::BIGINT FROM gl_account
    UNION ALL SELECT 'cost_center', count(*), sum(coalesce(allocation_weight, 1)) FROM cost_center
    UNION ALL SELECT 'budget_header', count(*), count(locked_date_time) FROM budget_header
    UNION ALL SELECT 'budget_line_item', count(*), sum(coalesce(final_amount, original_amount + adjusted_amount))
        FROM budget_line_item
    UNION ALL SELECT 'allocation_rule', count(*), sum(coalesce(rounding_precision, 2))::BIGINT FROM allocation_rule
    UNION ALL SELECT 'journal_header', count(*), count(*) FILTER (total_debits = total_credits) FROM journal_header
    UNION ALL SELECT 'journal_line', count(*), sum(debit_amount - credit_amount) FROM journal_line
)
SELECT table_name, row_count, coalesce(control, 0)::DECIMAL(38, 4) AS control_total FROM controls
