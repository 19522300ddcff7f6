"""Tests for date parsing and for age and tenure calculations."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import array_sort

from rostersift.functions.dates import (
    day_readings,
    decimal_years,
    sorts_after,
    to_day,
    whole_years,
)
from tests.support import assert_column_mapping

TODAY = date(2026, 1, 1)


def test_to_day_requires_valid_date_in_strict_iso_format(spark):
    invalid = [
        "2023-02-29",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05 08:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_column_mapping(
        spark, to_day, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_alternate_formats_yield_all_distinct_valid_dates(spark):
    expected_date = date(2019, 7, 14)
    variants = [
        "2019-7-14",
        " 2019/07/14 ",
        "14.7.2019",
        "7/14/2019",
        "14/07/2019",
        "20190714",
        "2019-07-14 08:30:00",
    ]
    cases = {
        **dict.fromkeys(variants, [expected_date]),
        "03/04/2020": [date(2020, 3, 4), date(2020, 4, 3)],
        "04/04/2020": [date(2020, 4, 4)],
        **dict.fromkeys(["31.02.2020", "14/7/19", "0000/1/1", "unknown"], []),
    }
    assert_column_mapping(spark, lambda text: array_sort(day_readings(text)), cases)


def test_unparsed_dates_compare_lexicographically(spark):
    cases = {
        "2026-01-01": False,
        "2026-01-02": True,
        "unknown": True,
        "01/02/2099": False,
        None: False,
    }
    assert_column_mapping(spark, partial(sorts_after, day=TODAY), cases)


def test_age_can_be_one_year_low_on_birthday_and_negative_before_birth(spark):
    cases = {
        date(2000, 1, 1): 26,
        date(2001, 1, 1): 24,
        date(2026, 1, 2): -1,
        None: None,
    }
    assert_column_mapping(spark, partial(whole_years, day=TODAY), cases, "date")


def test_tenure_rounds_to_one_decimal_and_is_null_on_overflow(spark):
    cases = {
        TODAY: 0,
        date(2025, 7, 2): Decimal("0.5"),
        date(2026, 2, 1): Decimal("-0.1"),
        date(1920, 1, 1): None,
    }
    assert_column_mapping(spark, partial(decimal_years, day=TODAY), cases, "date")
