-- measure / whole to ten decimals in whole-number arithmetic, or 0 if that is undefined or too large.
coalesce(try_cast(
    (
        sign(measure) * sign(whole) * (
            (2 * abs(measure * 10000)::HUGEINT * 10000000000 + abs(whole * 10000)::HUGEINT)
            // nullif(2 * abs(whole * 10000)::HUGEINT, 0)
        )
    )::DECIMAL(38, 0) * 0.0000000001
AS DECIMAL(18, 10)), 0)::DECIMAL(18, 10)
