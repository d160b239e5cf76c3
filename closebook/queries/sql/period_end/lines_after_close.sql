-- Expects periods with their budgets as "closing". Each period gets a consolidated budget with the period's id,
-- in which only that period's lines are open to allocation.
WITH consolidated AS MATERIALIZED (
    SELECT row_number() OVER () AS budget_line_item_id, c.fiscal_period_id AS budget_header_id, gl_account_id,
        cost_center_id, d.fiscal_period_id, final_amount::DECIMAL(19, 4) AS final_amount, false AS is_allocated
    FROM closing c JOIN {consolidate_budgets_direct} d USING (budget_header_id)
)
SELECT *, false AS is_new FROM consolidated WHERE fiscal_period_id != budget_header_id
UNION ALL
FROM (
    WITH budget_header AS (SELECT fiscal_period_id AS budget_header_id FROM closing),
    budget_line_item AS (FROM consolidated WHERE fiscal_period_id = budget_header_id)
    FROM {lines_after_allocation}
)
