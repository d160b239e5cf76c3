-- Each [numerator, denominator] of "fractions", in ten-thousandths, as an amount rounded half away from zero.
list_transform(fractions, lambda f: coalesce(
    (sign(f[1]) * sign(f[2]) * ((2 * abs(f[1]) + abs(f[2])) // nullif(2 * abs(f[2]), 0)))::DECIMAL(34, 0) * 0.0001, 0
)::DECIMAL(38, 4))
