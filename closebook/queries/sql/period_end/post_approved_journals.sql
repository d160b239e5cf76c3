WITH figures AS (
    SELECT journal_id, count(journal_line_id) AS line_count,
        count(journal_line_id) FILTER (
            a.gl_account_id IS NULL OR c.cost_center_id IS NULL OR is_postable IS FALSE
                OR debit_amount < 0 OR credit_amount < 0 OR debit_amount > 0 AND credit_amount > 0
        ) AS bad_lines,
        coalesce(sum(debit_amount), 0) AS total_debits, coalesce(sum(credit_amount), 0) AS total_credits
    FROM journal_header LEFT JOIN journal_line l USING (journal_id)
    LEFT JOIN gl_account a ON a.gl_account_id = l.gl_account_id
    LEFT JOIN cost_center c ON c.cost_center_id = l.cost_center_id
    GROUP BY ALL
)
SELECT journal_id, j.fiscal_period_id,
    CASE WHEN b.budget_header_id IS NULL THEN 'NO_BUDGET' WHEN p.fiscal_period_id IS NULL THEN 'NO_PERIOD'
        WHEN is_closed THEN 'PERIOD_CLOSED' WHEN line_count = 0 THEN 'NO_LINES' WHEN bad_lines > 0 THEN 'BAD_LINES'
        WHEN f.total_debits != f.total_credits THEN 'UNBALANCED' ELSE 'POSTED' END AS outcome,
    line_count, bad_lines, f.total_debits, f.total_credits, if(outcome = 'POSTED', 'POSTED', 'APPROVED') AS status_code,
    if(outcome = 'POSTED', 1, j.posted_by_user_id) AS posted_by_user_id,
    if(outcome = 'POSTED', TIMESTAMP '2026-06-30', j.posted_date_time) AS posted_date_time
FROM journal_header j JOIN figures f USING (journal_id)
LEFT JOIN budget_header b ON b.budget_header_id = j.budget_header_id
LEFT JOIN fiscal_period p ON p.fiscal_period_id = j.fiscal_period_id
WHERE j.status_code = 'APPROVED'
