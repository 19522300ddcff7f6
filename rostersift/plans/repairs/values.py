"""Suggested corrections for individual values, inferred from their format or from the rest of the table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    length,
    lit,
    min_by,
    regexp_extract,
    size,
    struct,
    trim,
    upper,
    when,
)

from rostersift.functions.conditions import first_matching_label
from rostersift.functions.dates import day_readings, unambiguous_date, to_day
from rostersift.functions.numbers import MONEY_TYPE
from rostersift.functions.text import email_domain, folded
from rostersift.operators.profile import unpivot_columns
from rostersift.operators.similarity import (
    select_best_suggestions,
    find_more_frequent_neighbours,
)
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.fields import STATUSES, cleaned
from rostersift.plans.workforce.statistics import classify_outlier, find_salary_outliers
from rostersift.workspace import materialize

# Units in which salaries are mistakenly entered, mapped to the multiplier that converts them to annual pay.
PAY_UNIT_MULTIPLIERS = {
    "hourly": 2080,
    "thousands": 1000,
    "weekly": 52,
    "monthly": 12,
    "extra_zero": Decimal("0.1"),
    "cents": Decimal("0.01"),
}


def recover_unparsed_dates(dates_df: DataFrame) -> DataFrame:
    """Try alternative date formats on each distinct string that fails strict parsing.

    A value is ``recovered`` only if all matching formats yield the same date; ``03/04/2020`` is ``ambiguous``.
    """
    value = col("value")
    date_count = size("readings")
    unparsed_df = unpivot_columns(dates_df).where(
        value.isNotNull() & to_day(value).isNull()
    )
    counts_df = unparsed_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn("readings", day_readings(value)).select(
        "column_name",
        value.alias("raw_value"),
        first_matching_label(
            {
                "unreadable": date_count == 0,
                "recovered": date_count == 1,
                "ambiguous": date_count > 1,
            }
        ).alias("outcome"),
        unambiguous_date(col("readings")).alias("recovered_date"),
        "row_count",
    )


def suggest_domains(
    raw_df: DataFrame, max_edits: int = 2, min_ratio: int = 20
) -> DataFrame:
    """Suggest corrections for likely typos in valid email domains.

    The suggestion is the most frequent domain within ``max_edits`` that is at least ``min_ratio`` times as common.
    """
    counts_df = raw_df.groupBy(email_domain(cleaned("email")).alias("text")).agg(
        count("*").alias("row_count")
    )
    typos_df = select_best_suggestions(
        find_more_frequent_neighbours(counts_df, max_edits, min_ratio)
    )
    return typos_df.withColumnsRenamed(
        {"text": "email_domain", "suggestion": "suggested_domain"}
    )


def suggest_categories(
    categories_df: DataFrame, max_edits: int = 2, min_ratio: int = 20
) -> DataFrame:
    """Find each ``spelling`` that is a likely typo of a much more frequent value in the same column.

    Case and padding are ignored. This catches errors that case normalization misses: ``in-active`` would load
    as Active. The edit distance must be less than half the spelling's length, known statuses are never
    flagged, and the closest match is suggested.
    """
    grouped_spellings = unpivot_columns(categories_df).groupBy(
        "column_name", folded(col("value")).alias("text")
    )
    counts_df = grouped_spellings.agg(count("*").alias("row_count"))
    neighbours_df = find_more_frequent_neighbours(
        counts_df, max_edits, min_ratio, within=["column_name"]
    )
    is_known_status = (col("column_name") == "status") & col("text").isin(
        *map(str.lower, STATUSES)
    )
    candidates_df = neighbours_df.where(
        ~is_known_status & (2 * col("edits") < length("text"))
    )
    return select_best_suggestions(candidates_df, nearest_first=True).withColumnRenamed(
        "text", "spelling"
    )


def suggest_states(raw_df: DataFrame) -> DataFrame:
    """Return each state that differs from ``usual_state``, the most frequent state for its five-digit ZIP code."""
    locations_df = raw_df.select(
        regexp_extract(trim("zip_code"), "^[0-9]{5}", 0).alias("zip"),
        upper(trim("state")).alias("state"),
    )
    counts_df = materialize(
        locations_df.groupBy("zip", "state").agg(count("*").alias("row_count"))
    )
    counts_df = counts_df.where("zip <> '' AND state <> ''")
    top_states_df = counts_df.groupBy("zip").agg(
        min_by("state", struct(-col("row_count"), "state")).alias("usual_state"),
        F.max("row_count").alias("usual_rows"),
    )
    return skew_join(counts_df, top_states_df, ["zip"]).where("state <> usual_state")


def suggest_salaries(employees_df: DataFrame) -> DataFrame:
    """Return a ``suggested_salary`` for each outlier that is in range for its job once converted from another ``unit``.

    If several units qualify, choose the one whose result is closest to the midpoint of the job's quartiles.
    """

    def build_candidate(unit: str, multiplier: int | Decimal) -> Column:
        annual_salary = (col("salary") * multiplier).try_cast(MONEY_TYPE)
        distance = F.abs(annual_salary * 2 - col("q1") - col("q3"))
        candidate = struct(
            distance.alias("distance"),
            lit(unit).alias("unit"),
            annual_salary.alias("suggested_salary"),
        )
        return when(
            (annual_salary > 0) & classify_outlier(annual_salary).isNull(), candidate
        )

    best_candidate = least(
        *(
            build_candidate(unit, multiplier)
            for unit, multiplier in PAY_UNIT_MULTIPLIERS.items()
        )
    )
    repairable_df = (
        find_salary_outliers(employees_df)
        .withColumn("best", best_candidate)
        .where("best IS NOT NULL")
    )
    return repairable_df.select(
        "employee_id", "job", "salary", "best.unit", "best.suggested_salary"
    )
