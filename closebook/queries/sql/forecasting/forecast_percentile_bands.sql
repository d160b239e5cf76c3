SELECT budget_header_id, gl_account_id, cost_center_id, count(*) AS point_count,
    quantile_cont(amount::DOUBLE, 0.05) AS lower_band, quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
    quantile_cont(amount::DOUBLE, 0.95) AS upper_band
FROM {series_points} GROUP BY ALL
