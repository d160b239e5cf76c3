SELECT fiscal_period_id, budget_header_id FROM fiscal_period JOIN {active_budgets} USING (fiscal_period_id)
WHERE NOT is_closed AND NOT is_adjustment_period ORDER BY fiscal_year, fiscal_month, fiscal_period_id LIMIT 1
