"""Exact decimal arithmetic on amounts. Stored amounts are DECIMAL(19, 4) and totals are DECIMAL(38, 4)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_DECIMALS = 4
SMALLEST_AMOUNT = Decimal(10) ** -AMOUNT_DECIMALS

# Result scale when Spark divides two precision-38 decimals. The quotient is correctly rounded half away from zero.
_QUOTIENT_DECIMALS = 6


def total(amount: str) -> Column:
    """Sum an amount over a group, treating nulls and empty groups as 0."""
    return zero_if_null(f"sum({amount})")


def zero_if_null(amount: str) -> Column:
    """Cast an amount to DECIMAL(38, 4), replacing null with 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 4))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null for a zero denominator and normalizing negative zero."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE)) + 0D"
    )


def exact_ratio(numerator: str, denominator: str, digits: int, decimals: int) -> Column:
    """Divide two amounts, rounding only once, half away from zero.

    Returns null if the denominator is 0 or the result overflows ``decimal(digits, decimals)``.
    Rounding Spark's quotient again would cause double-rounding errors near ties, so the numerator
    is scaled to make Spark round at the requested decimal place.
    """
    return expr(exact_ratio_sql(numerator, denominator, digits, decimals))


def exact_ratio_sql(
    numerator: str, denominator: str, digits: int, decimals: int
) -> str:
    """Build the SQL expression for ``exact_ratio``."""
    scale_factor = Decimal(10) ** (decimals - _QUOTIENT_DECIMALS)
    scaled_numerator = f"CAST(CAST({numerator} AS DECIMAL(38, 4)) * {scale_factor:f}BD AS DECIMAL(38, 6))"
    quotient = f"try_divide({scaled_numerator}, CAST({denominator} AS DECIMAL(38, 4)))"
    # Narrow the precision first: scaling back adds digits, and Spark would reduce the scale to fit them.
    narrowed_quotient = (
        f"try_cast({quotient} AS DECIMAL({min(digits, 30)}, {_QUOTIENT_DECIMALS}))"
    )
    return f"CAST({narrowed_quotient} * {1 / scale_factor:f}BD AS DECIMAL({digits}, {decimals}))"


def exceeds_share(amount: str, base: str, share: Decimal) -> Column:
    """Check whether ``|amount| > share * |base|``, without rounding."""
    return expr(
        f"CAST(abs({amount}) AS DECIMAL(28, 4)) > CAST(abs({base}) AS DECIMAL(28, 4)) * {share:f}BD"
    )


def round_by_method(amount: str, method: str, decimals: str) -> Column:
    """Round an amount using a per-row method and scale (0 to 4), returning DECIMAL(19, 4).

    UP uses the ceiling, DOWN uses the floor, and any other method rounds half away from zero. Spark
    requires a literal scale, so the amount is scaled up, rounded to an integer and scaled back.
    """

    def build_scale_factor_sql(base: Decimal) -> str:
        branches = " ".join(
            f"WHEN {decimals} <= {scale} THEN {base**scale:f}BD"
            for scale in range(AMOUNT_DECIMALS)
        )
        return f"CASE {branches} ELSE {base**AMOUNT_DECIMALS:f}BD END"

    scaled = (
        f"CAST({amount} AS DECIMAL(32, 14)) * {build_scale_factor_sql(Decimal(10))}"
    )
    rounded = f"CASE {method} WHEN 'UP' THEN ceil({scaled}) WHEN 'DOWN' THEN floor({scaled}) ELSE round({scaled}) END"
    return expr(
        f"CAST({rounded} * {build_scale_factor_sql(Decimal('0.1'))} AS DECIMAL(19, 4))"
    )


def format_amount(amount: str) -> Column:
    """Format an amount like ``-1,250.00``. Rounds first because ``format_number`` rounds half to even."""
    return expr(f"format_number(round({amount}, 2), 2)")
