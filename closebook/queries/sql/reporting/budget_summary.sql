SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, budget_code, budget_name, budget_type,
    scenario_type, h.fiscal_year, fiscal_quarter, fiscal_month, period_name, account_number, account_name, account_type,
    cost_center_code, cost_center_name, parent_cost_center_id,
    sum(original_amount) AS total_original_amount, sum(adjusted_amount) AS total_adjusted_amount,
    sum(original_amount + adjusted_amount) AS total_final_amount,
    coalesce(sum(local_currency_amount), 0) AS total_local_currency,
    coalesce(sum(reporting_currency_amount), 0) AS total_reporting_currency, count(*) AS line_item_count
FROM budget_line_item JOIN budget_header h USING (budget_header_id) JOIN gl_account USING (gl_account_id)
JOIN cost_center USING (cost_center_id) JOIN fiscal_period USING (fiscal_period_id)
GROUP BY ALL
