-- Expects rows of series_points as "points".
WITH windowed AS (
    SELECT *, lag(amount, 1, 0) OVER earlier AS previous_amount, lag(amount, 12) OVER earlier AS year_ago_amount,
        [
            [
                if(x = 1, 0, x * sum(x * y) OVER whole - sum(x) OVER whole * sum(y) OVER whole),
                x * sum(x * x) OVER whole - sum(x) OVER whole * sum(x) OVER whole
            ],
            [(y - lag(y, 12) OVER earlier) * 10000, lag(y, 12) OVER earlier]
        ] AS fractions
    FROM (SELECT *, (amount * 10000)::HUGEINT AS y FROM points)
    WINDOW whole AS (PARTITION BY series), earlier AS (PARTITION BY series ORDER BY x)
)
SELECT *, components[1] AS trend_component, components[2] AS cyclical_component
FROM (SELECT *, {rounded_fractions} AS components FROM windowed)
