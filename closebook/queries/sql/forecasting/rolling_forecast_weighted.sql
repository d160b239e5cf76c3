SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, step_ahead,
    weighted_mean * coalesce(season, 1) * pow(1.005, step_ahead) AS forecast_amount,
    weighted_mean - 1.96 * std_dev * sqrt(step_ahead) AS lower_bound,
    weighted_mean + 1.96 * std_dev * sqrt(step_ahead) AS upper_bound
FROM {forecast_baselines} JOIN {forecast_periods} USING (budget_header_id)
