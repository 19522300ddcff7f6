"""Column expressions for parsing dates and calculating elapsed years."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    datediff,
    floor,
    get,
    lit,
    regexp_replace,
    size,
    trim,
    when,
    year,
)

# Average year length used to calculate age and tenure.
DAYS_PER_YEAR = 365.25

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
# Common date formats as (pattern, replacement) pairs. Each replacement reorders the groups to year-month-day.
_DATE_FORMATS = (
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", "$1-$2-$3"),
    (r"(\d{4})/(\d{1,2})/(\d{1,2})", "$1-$2-$3"),
    (r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "$3-$2-$1"),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2"),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$2-$1"),
    (r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3"),
    (r"(\d{4})-(\d{2})-(\d{2}) \d{2}:\d{2}:\d{2}", "$1-$2-$3"),
)


def to_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_readings(text: Column) -> Column:
    """Parse the trimmed text with every supported format and return an array of the distinct valid dates."""
    trimmed = trim(text)

    def parse_date(pattern: str, replacement: str) -> Column:
        anchored_pattern = rf"^{pattern}\z"
        return when(
            trimmed.rlike(anchored_pattern),
            regexp_replace(trimmed, anchored_pattern, replacement).try_cast("date"),
        )

    candidates = array(
        *(parse_date(pattern, replacement) for pattern, replacement in _DATE_FORMATS)
    )
    return array_distinct(F.filter(candidates, lambda day: year(day) > 0))


def unambiguous_date(candidates: Column) -> Column:
    """Return the date from a `day_readings` array with exactly one candidate, otherwise null."""
    return when(size(candidates) == 1, get(candidates, 0))


def sorts_after(text: Column, day: date) -> Column:
    """Return true if a raw date string sorts lexicographically after ``day``, as ``unknown`` does; false for null."""
    return text.isNotNull() & (text > day.isoformat())


def years_until(start: Column, day: date) -> Column:
    """Return the years from ``start`` to ``day`` as a double, negative if ``start`` is later."""
    return datediff(lit(day), start) / DAYS_PER_YEAR


def whole_years(start: Column, day: date) -> Column:
    """Return completed years, e.g. for age. This uses a day count, so it can be one too low on an anniversary."""
    return floor(years_until(start, day)).cast("int")


def decimal_years(start: Column, day: date) -> Column:
    """Return years to one decimal place, e.g. for tenure, or null if the absolute value exceeds 99.9."""
    return years_until(start, day).try_cast("decimal(3,1)")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
