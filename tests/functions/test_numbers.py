"""Tests for numeric parsing, salary banding and rounding."""

from decimal import Decimal

from pyspark.sql.functions import lit

from rostersift.functions.numbers import (
    ceiling_percent,
    percentage,
    rounded_ratio,
    to_integer,
    to_money,
)
from rostersift.plans.cleaning.fields import salary_band
from tests.support import assert_column_mapping


def test_to_integer_accepts_signs_and_padding(spark):
    assert_column_mapping(
        spark,
        to_integer,
        {" 007 ": 7, "+7": 7, "\t-7\n": -7, str(2**63 - 1): 2**63 - 1},
    )


def test_to_integer_returns_null_for_invalid_input(spark):
    assert_column_mapping(
        spark,
        to_integer,
        dict.fromkeys(["12.0", "E-17", "1e3", "٧", "1 2", "-", "", str(2**63), None]),
    )


def test_to_money_strips_formatting_and_rounds_half_up(spark):
    cases = {
        '"$12,345"': "12345.00",
        " 12.345 ": "12.35",
        "-0.005": "-0.01",
        "1e3": "1000.00",
        "1.234,56": "1.23",
        ".5": "0.50",
        "99999999.99": "99999999.99",
        "1e-9999999": "0.00",
    }
    assert_column_mapping(
        spark, to_money, {text: Decimal(amount) for text, amount in cases.items()}
    )


def test_to_money_returns_null_for_invalid_input_or_overflow(spark):
    invalid = [
        "",
        "$",
        "n/a",
        "NaN",
        "Infinity",
        "64k",
        "(5)",
        "100000000",
        "99999999.995",
        "1e9999999",
        None,
    ]
    assert_column_mapping(spark, to_money, dict.fromkeys(invalid))


def test_mid_salary_band_bounds_are_inclusive(spark):
    cases = {
        "-5": "Junior",
        "49999.99": "Junior",
        "50000": "Mid",
        "80000": "Mid",
        "80000.01": "Senior",
        None: None,
    }
    assert_column_mapping(spark, lambda text: salary_band(to_money(text)), cases)


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    cases = {16: Decimal("6.3"), 3: Decimal("33.3"), 1: Decimal("100.0"), 0: None}
    assert_column_mapping(
        spark, lambda denominator: percentage(lit(1), denominator), cases, "bigint"
    )


def test_rounded_ratio_avoids_double_rounding_for_large_counts(spark):
    midpoint = 5 * 10**11
    cases = {
        midpoint - 1: Decimal("0.0"),
        midpoint: Decimal("0.1"),
        -midpoint: Decimal("-0.1"),
    }
    assert_column_mapping(
        spark, lambda numerator: rounded_ratio(numerator, lit(10**13)), cases, "bigint"
    )


def test_ceiling_percent_rounds_up(spark):
    assert_column_mapping(
        spark,
        lambda count: ceiling_percent(count, 7),
        {0: 0, 1: 1, 100: 7, 101: 8},
        "bigint",
    )


def test_to_money_is_consistent_across_exponent_formats(spark):
    cases = {
        f"49999.99499999999999e{exponent}": Decimal("49999.99")
        for exponent in ("0", "00", "-000000000000")
    }
    cases |= {
        "4999999499999999999e-14": Decimal("49999.99"),
        "0e99999999999": 0,
        "1e99999999999": None,
    }
    assert_column_mapping(spark, to_money, cases)
