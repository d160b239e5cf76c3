WITH planned AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, sum(final_amount) AS amount
    FROM budget_line_item GROUP BY ALL
),
posted AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id,
        sum(debit_amount - credit_amount) AS amount
    FROM journal_header JOIN journal_line USING (journal_id) WHERE status_code = 'POSTED' GROUP BY ALL
)
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, coalesce(planned.amount, 0) AS budget_amount,
    coalesce(posted.amount, 0) AS journal_amount, budget_amount + journal_amount AS adjusted_balance
FROM planned FULL JOIN posted USING (budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
