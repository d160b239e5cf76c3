import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from closebook.functions.money import (
    exact_ratio,
    exceeds_share,
    format_amount,
    safe_divide,
    round_by_method,
)
from closebook.functions.text import extract_entity_code, split_list

AMOUNTS_SCHEMA = "a DECIMAL(29, 4), b DECIMAL(29, 4)"


def evaluate_column(spark, rows, schema, column) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def round_half_away_from_zero(value: Fraction, decimals: int) -> Fraction:
    units = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**decimals)


@pytest.mark.parametrize(("digits", "decimals"), [(18, 10), (38, 4)])
def test_exact_ratio_avoids_double_rounding(spark, digits, decimals):
    rng = random.Random(1)
    denominator = Decimal(2 * 10**14)
    boundary_pairs = [
        (sign * denominator / 2 / 10**decimals + offset, denominator)
        for sign in (1, -1)
        for offset in (Decimal("-0.0001"), 0)
    ]
    pairs = boundary_pairs + [
        (
            Decimal(rng.randint(-(10**17), 10**17)) / 10**4,
            Decimal(rng.randint(10**10, 10**17)) / 10**4,
        )
        for _ in range(300)
    ]
    expected = [
        round_half_away_from_zero(Fraction(a) / Fraction(b), decimals) for a, b in pairs
    ]
    assert (
        evaluate_column(
            spark, pairs, AMOUNTS_SCHEMA, exact_ratio("a", "b", digits, decimals)
        )
        == expected
    )


def test_exact_ratio_is_null_when_undefined_or_on_overflow(spark):
    one = Decimal(1)
    pairs = [
        (one, Decimal(0)),
        (Decimal(10**8), one),
        (None, one),
        (Decimal(10**8 - 1), one),
    ]
    assert evaluate_column(
        spark, pairs, AMOUNTS_SCHEMA, exact_ratio("a", "b", 18, 10)
    ) == [None, None, None, 10**8 - 1]


def test_safe_divide_does_not_return_negative_zero(spark):
    [zero] = evaluate_column(
        spark, [(Decimal(0), Decimal(-5))], AMOUNTS_SCHEMA, safe_divide("a", "b")
    )
    assert math.copysign(1, zero) == 1


def test_exceeds_share_does_not_round_threshold(spark):
    pairs = [
        (Decimal("0.1235"), Decimal("123.4999")),
        (Decimal("-0.1235"), Decimal("-123.5")),
    ]
    assert evaluate_column(
        spark, pairs, AMOUNTS_SCHEMA, exceeds_share("a", "b", Decimal("0.001"))
    ) == [True, False]


def test_round_by_method(spark):
    cases = {
        ("33.3333", "UP", 2): "33.34",
        ("33.3333", "DOWN", 2): "33.33",
        ("-33.3333", "UP", 2): "-33.33",
        ("-33.3333", "DOWN", 2): "-33.34",
        ("0.125", "NEAREST", 2): "0.13",
        ("-0.125", None, 2): "-0.13",
        ("0.00000000000001", "UP", 9): "0.0001",
        ("14.5", "NONE", -3): "15",
        ("999999999999999.99989999999999", "UP", 4): "999999999999999.9999",
    }
    rows = [(Decimal(amount), method, decimals) for amount, method, decimals in cases]
    rounded = evaluate_column(
        spark,
        rows,
        "a DECIMAL(38, 14), m STRING, d INT",
        round_by_method("a", "m", "d"),
    )
    assert rounded == list(map(Decimal, cases.values()))


def test_format_amount(spark):
    rows = [(Decimal(amount), None) for amount in ("1250", "-1200.125", "-0.004")]
    assert evaluate_column(spark, rows, AMOUNTS_SCHEMA, format_amount("a")) == [
        "1,250.00",
        "-1,200.13",
        "0.00",
    ]


def test_extract_entity_code_returns_prefix_before_first_hyphen(spark):
    codes = [("ARV-1-2",), ("CC7",), ("-1",)]
    assert evaluate_column(
        spark, codes, "code STRING", extract_entity_code("code")
    ) == ["ARV", "CC7", ""]


def test_split_list_drops_blanks_and_duplicates():
    assert split_list("ARV, BOK,,CYL ,ARV") == ["ARV", "BOK", "CYL"]
