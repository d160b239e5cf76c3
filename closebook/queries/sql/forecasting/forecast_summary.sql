SELECT budget_header_id, account_type, fiscal_year, fiscal_quarter, sum(forecast_amount) AS total_forecast,
    sum(lower_bound) AS total_lower_bound, sum(upper_bound) AS total_upper_bound
FROM {rolling_forecast_weighted} JOIN gl_account USING (gl_account_id) JOIN fiscal_period USING (fiscal_period_id)
GROUP BY ALL
