WITH results (table_name, row_id, check_name, passed) AS (
    SELECT 'fiscal_period', fiscal_period_id, unnest(['QUARTER', 'MONTH', 'DATE_RANGE']),
        unnest([fiscal_quarter BETWEEN 1 AND 4, fiscal_month BETWEEN 1 AND 13, period_end_date >= period_start_date])
    FROM fiscal_period
    UNION ALL
    SELECT 'cost_center', cost_center_id, unnest(['WEIGHT', 'START_DATE']),
        unnest([allocation_weight BETWEEN 0 AND 1, effective_from_date IS NOT NULL])
    FROM cost_center
    UNION ALL
    SELECT 'gl_account', gl_account_id, unnest(['ACCOUNT_TYPE', 'NORMAL_BALANCE']),
        unnest([account_type IN ('A', 'L', 'E', 'R', 'X'), normal_balance IN ('D', 'C')])
    FROM gl_account
    UNION ALL
    SELECT 'budget_header', budget_header_id, 'STATUS',
        status_code IN ('DRAFT', 'SUBMITTED', 'APPROVED', 'REJECTED', 'LOCKED', 'ARCHIVED')
    FROM budget_header
    UNION ALL
    SELECT 'allocation_rule', allocation_rule_id, unnest(['RULE_TYPE', 'ROUNDING']),
        unnest([
            rule_type IN ('DIRECT', 'STEP_DOWN', 'RECIPROCAL', 'ACTIVITY_BASED'),
            rounding_method IN ('NEAREST', 'UP', 'DOWN', 'NONE')
        ])
    FROM allocation_rule
    UNION ALL
    SELECT 'journal_line', journal_line_id, 'DEBIT_CREDIT',
        debit_amount >= 0 AND credit_amount >= 0 AND NOT (debit_amount > 0 AND credit_amount > 0)
    FROM journal_line
)
SELECT table_name, row_id, check_name FROM results WHERE passed IS NOT TRUE
