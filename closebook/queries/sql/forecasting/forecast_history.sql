WITH windowed AS (
    SELECT *,
        [
            [sum(y) OVER (earlier ROWS 2 PRECEDING), least(x, 3)],
            [sum(y) OVER (earlier ROWS 5 PRECEDING), least(x, 6)],
            [sum(y) OVER (earlier ROWS 11 PRECEDING), least(x, 12)]
        ] AS fractions
    FROM (SELECT *, (amount * 10000)::HUGEINT AS y FROM {series_points})
    WINDOW earlier AS (PARTITION BY series ORDER BY x)
)
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, x AS series_position, amount,
    pow(0.9, 12 - x) AS decay_weight, means[1] AS mean_3, means[2] AS mean_6, means[3] AS mean_12,
    amount - mean_12 AS residual
FROM (SELECT *, {rounded_fractions} AS means FROM windowed)
