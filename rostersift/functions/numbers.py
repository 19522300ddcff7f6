"""Column expressions for parsing numbers, assigning them to bands and rounding ratios exactly."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, replace, when

MONEY_TYPE = "decimal(10,2)"
PAYROLL_TYPE = "decimal(20,2)"
# Characters stripped from an amount before parsing: currency symbol, thousands separator and quotes.
MONEY_FORMATTING_CHARS = '$,"'

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]++(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
# In every decimal type, magnitudes below _TINY round to zero and those above _HUGE overflow.
_TINY, _HUGE = 1e-40, 1e40


class Band(NamedTuple):
    """A labeled range with upper bound ``limit``. The last band is unbounded."""

    label: str
    limit: float | None = None
    includes_limit: bool = False


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with optional sign and surrounding whitespace; null if invalid.

    The regex filters out malformed values first, because every failed cast incurs a JVM exception.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_money(
    text: Column, decoration: str = MONEY_FORMATTING_CHARS, data_type: str = MONEY_TYPE
) -> Column:
    """Strip the ``decoration`` characters and parse the amount, rounding half-up; null if invalid or out of range.

    Parsing is exact. The double only detects extreme magnitudes, as exact arithmetic takes seconds on ``1e-9999999``.
    """
    for character in decoration:
        text = replace(text, lit(character))
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < _TINY, "0").when(magnitude < _HUGE, text)
    return when(text.rlike(_NUMBER_PATTERN), bounded_text.try_cast(data_type))


def assign_band(amount: Column, bands: Sequence[Band]) -> Column:
    """Return the label of the first matching band, or null for a null amount. ``bands`` must be in ascending order."""

    def is_within_limit(band: Band) -> Column:
        if band.limit is None:
            return amount.isNotNull()
        return amount <= band.limit if band.includes_limit else amount < band.limit

    return coalesce(*(when(is_within_limit(band), band.label) for band in bands))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero, without floating-point error."""
    return call_function("div", dividend, lit(divisor))


def ceiling_percent(count: Column, percent: Column | int) -> Column:
    """Return ``percent`` percent of ``count``, rounded up to an integer."""
    return integer_divide(count * percent + 99, 100)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-up to one decimal place, or null if ``count`` is 0.

    Integer division avoids double rounding of a decimal quotient, which gives wrong results near ties for large counts.
    """
    tenths = integer_divide(F.abs(total) * 20 + count, count * 2)
    return when(count > 0, when(total < 0, -tenths).otherwise(tenths) * expr("0.1BD"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-up to one decimal place."""
    return rounded_ratio(part * 100, total).cast("decimal(4,1)")


def rounded_mean(value: Column) -> Column:
    """Return an aggregate for the mean of the non-null values, rounded half-up to one decimal place."""
    return rounded_ratio(F.sum(value), F.count(value))
