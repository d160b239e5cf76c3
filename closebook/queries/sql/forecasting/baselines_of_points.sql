-- Expects rows of series_points as "points".
SELECT budget_header_id, gl_account_id, cost_center_id, max(x) AS last_position,
    sum(amount::DOUBLE * pow(0.9, 12 - x)) / sum(pow(0.9, 12 - x)) AS weighted_mean,
    avg(trend_component)::DOUBLE AS mean_trend, stddev_samp(amount::DOUBLE) AS std_dev
FROM {components_of_points} GROUP BY ALL
