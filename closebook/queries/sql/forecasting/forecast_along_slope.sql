SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, step_ahead,
    weighted_mean + slope * (last_position + step_ahead) AS forecast_amount,
    0.8 * weighted_mean AS lower_bound, 1.2 * weighted_mean AS upper_bound
FROM {forecast_baselines} JOIN {forecast_fitted_trend} USING (budget_header_id, gl_account_id, cost_center_id)
JOIN {forecast_periods} USING (budget_header_id)
