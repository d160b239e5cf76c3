WITH predicted AS (
    SELECT budget_header_id, amount,
        unnest(['WEIGHTED_AVERAGE', 'LINEAR_TREND', 'EXPONENTIAL', 'SEASONAL']) AS forecast_method,
        unnest([
            weighted_mean * coalesce(season, 1) * pow(1.005, k), weighted_mean + mean_trend * (last_position + k),
            weighted_mean * pow(1.02, k), weighted_mean * season * (1 + 0.06 * k / 12)
        ]) AS prediction
    FROM {held_out_points}
)
SELECT budget_header_id, forecast_method, count(*) AS point_count, avg(abs(prediction - amount)) AS mean_absolute_error
FROM predicted WHERE prediction IS NOT NULL GROUP BY ALL
