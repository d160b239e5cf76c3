WITH points AS (FROM {series_points})
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, trend_component, previous_amount,
    year_ago_amount, cyclical_component
FROM {components_of_points}
