SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, amount AS actual_amount,
    weighted_mean AS baseline_amount
FROM {held_out_points}
