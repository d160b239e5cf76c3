-- Expects pairs of a budget and its base as "compared".
WITH base AS (
    SELECT h.budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, sum(final_amount) AS amount
    FROM compared h JOIN budget_line_item l ON l.budget_header_id = h.base_budget_header_id GROUP BY ALL
),
own AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, sum(final_amount) AS amount
    FROM budget_line_item GROUP BY ALL
)
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, base_budget_header_id, account_number,
    account_name, account_type, cost_center_code, cost_center_name, p.fiscal_year, fiscal_month, period_name,
    coalesce(base.amount, 0) AS budget_amount, coalesce(own.amount, 0) AS comparison_amount,
    comparison_amount - budget_amount AS variance_amount,
    variance_amount::DOUBLE / nullif(budget_amount, 0)::DOUBLE * 100 AS variance_percentage,
    ['UNFAVORABLE', 'ON_TARGET', 'FAVORABLE'][sign(variance_amount)::INT + 2] AS variance_status,
    (budget_amount != 0 AND abs(variance_amount) > abs(budget_amount))::INT AS exceeds_threshold
FROM base FULL JOIN own USING (budget_header_id, gl_account_id, cost_center_id, fiscal_period_id)
JOIN compared USING (budget_header_id) JOIN gl_account USING (gl_account_id)
JOIN cost_center USING (cost_center_id) JOIN fiscal_period p USING (fiscal_period_id)
