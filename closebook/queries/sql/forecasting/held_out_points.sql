WITH long_series AS (
    SELECT *, x - max(x) OVER (PARTITION BY series) + 3 AS k, {planned_season} AS season
    FROM {series_points} QUALIFY max(x) OVER (PARTITION BY series) >= 9
),
points AS (FROM long_series WHERE k <= 0)
FROM long_series JOIN {baselines_of_points} USING (budget_header_id, gl_account_id, cost_center_id) WHERE k > 0
