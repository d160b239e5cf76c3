SELECT budget_header_id, count(amount) AS history_points, coalesce(projected, 0) AS forecast_points,
    avg(abs(residual))::DOUBLE AS mean_absolute_residual, stddev_samp(amount::DOUBLE) AS history_std_dev
FROM budget_header LEFT JOIN {forecast_history} USING (budget_header_id)
LEFT JOIN (SELECT budget_header_id, count(*) AS projected FROM {rolling_forecast_weighted} GROUP BY ALL)
    USING (budget_header_id)
GROUP BY ALL
