WITH consolidated AS (
    SELECT budget_header_id, base_budget_header_id, coalesce(status_code = 'DRAFT' AND base_budget_header_id IN (
        SELECT budget_header_id FROM budget_header WHERE status_code IN ('APPROVED', 'LOCKED')), false) AS was_replaced
    FROM budget_header WHERE budget_type = 'CONSOLIDATED'
),
lines AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, was_replaced,
        original_amount, adjusted_amount, final_amount
    FROM budget_line_item JOIN consolidated USING (budget_header_id) WHERE NOT was_replaced
    UNION ALL
    SELECT c.budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, true, final_amount, 0, final_amount
    FROM {consolidate_budgets_direct} d JOIN consolidated c ON c.base_budget_header_id = d.budget_header_id
    WHERE was_replaced
)
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, was_replaced, count(*) AS line_count,
    coalesce(sum(original_amount), 0) AS original_amount, sum(adjusted_amount) AS adjusted_amount,
    coalesce(sum(final_amount), 0) AS final_amount
FROM lines GROUP BY ALL
