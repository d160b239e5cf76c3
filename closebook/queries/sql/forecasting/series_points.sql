SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, p.fiscal_year, fiscal_month,
    [budget_header_id, gl_account_id, cost_center_id] AS series, coalesce(sum(final_amount), 0) AS amount,
    (row_number() OVER (
        PARTITION BY budget_header_id, gl_account_id, cost_center_id
        ORDER BY p.fiscal_year, fiscal_month, fiscal_period_id
    ))::INT AS x
FROM budget_line_item JOIN budget_header h USING (budget_header_id) JOIN fiscal_period p USING (fiscal_period_id)
WHERE p.fiscal_year >= h.fiscal_year - 1
GROUP BY budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, p.fiscal_year, fiscal_month
