"""Clean a full extract: deduplicate by id, then drop future hires and records missing a required field.

The first two filters operate on raw strings. As a result, ``7`` and ``007`` are different ids, deduplication
can keep an invalid record over a valid one, and a hire date of ``unknown`` is treated as a future date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from rostersift.functions.conditions import explode_rows
from rostersift.functions.dates import sorts_after
from rostersift.functions.text import is_email
from rostersift.operators.rows import (
    dedupe_by_key,
    drop_future_dates,
    mark_duplicates,
    require_fields,
)
from rostersift.plans.cleaning.fields import (
    REQUIRED_FIELDS,
    clean_fields,
    rejection_reason,
)
from rostersift.plans.schema import RAW_FIELDS

FILTERS = ("duplicate_id", "future_hire_date", "missing_required")
_FUNNEL_COUNT_COLUMNS = ("raw_rows", "unique_rows", "hired_rows", "clean_rows")


def clean_extract(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the typed, deduplicated and enriched employee records of a raw extract. Requires one shuffle."""
    return (
        raw.select(*RAW_FIELDS)
        .transform(dedupe_by_key, ["employee_id"])
        .transform(drop_future_dates, "hire_date", as_of)
        .transform(clean_fields, as_of)
        .transform(require_fields, REQUIRED_FIELDS)
    )


def nullify_fields_after(raw: DataFrame, last_field: str) -> DataFrame:
    """Set the fields after ``last_field`` to null, so reports avoid reading and shuffling unused columns.

    Deduplication compares fields in order, so later fields cannot affect the retained row's earlier values.
    """
    return raw.withColumns(
        dict.fromkeys(
            RAW_FIELDS[RAW_FIELDS.index(last_field) + 1 :], lit(None).cast("string")
        )
    )


def deduplicate_and_validate(
    raw: DataFrame, as_of: date, within: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned record per id with its rejection ``reason``, which is null for the rows `clean_extract` keeps.

    ``copies`` is the id's raw row count, and ``invalid_email`` flags a malformed raw email. If
    ``within`` is given, each group of those columns is treated as a separate extract.
    """
    deduplicated = dedupe_by_key(
        raw.select(*RAW_FIELDS, *within), ["employee_id", *within], count_as="copies"
    )
    flagged = deduplicated.withColumns(
        {
            "hired_in_future": sorts_after(col("hire_date"), as_of),
            "invalid_email": ~is_email(col("email")),
        }
    )
    return clean_fields(flagged, as_of).withColumn(
        "reason", rejection_reason(col("hired_in_future"), col)
    )


def validation_counts() -> list[Column]:
    """Return aggregate expressions for the output of `deduplicate_and_validate`.

    They count the rows before and after each filter, and the invalid emails after the first two filters.
    """
    is_hired = ~col("hired_in_future")
    return [
        coalesce(F.sum("copies"), lit(0)).alias("raw_rows"),
        count("*").alias("unique_rows"),
        count_if(is_hired).alias("hired_rows"),
        count_if(isnull("reason")).alias("clean_rows"),
        count_if(is_hired & col("invalid_email")).alias("invalid_emails"),
    ]


def build_funnel_steps(counts: Mapping[str, int] | DataFrame) -> list[dict[str, Any]]:
    """Return each filter's removed and remaining row counts, given `validation_counts` as integers or columns."""
    count_pairs = pairwise(counts[name] for name in _FUNNEL_COUNT_COLUMNS)
    return [
        {"step": step, "stage": stage, "removed": before - after, "remaining": after}
        for step, (stage, (before, after)) in enumerate(
            zip(FILTERS, count_pairs, strict=True), start=1
        )
    ]


def build_filter_funnel(raw: DataFrame, as_of: date) -> DataFrame:
    """Return one row per filter with its removed and remaining row counts, which reconcile with the raw total."""
    counts = deduplicate_and_validate(
        nullify_fields_after(raw, "hire_date"), as_of
    ).agg(*validation_counts())
    return counts.select(explode_rows(build_funnel_steps(counts)))


def count_invalid_emails(raw: DataFrame, as_of: date) -> DataFrame:
    """Count the rows that pass the first two filters, and how many of them have a malformed email before trimming."""
    counts = deduplicate_and_validate(
        nullify_fields_after(raw, "hire_date"), as_of
    ).agg(*validation_counts())
    return counts.select(col("hired_rows").alias("rows_checked"), "invalid_emails")


def with_rejection_reason(raw: DataFrame, as_of: date) -> DataFrame:
    """Return every raw row unchanged, with the ``reason`` `clean_extract` rejects it, or null if it is accepted."""
    validation_error = rejection_reason(sorts_after(col("hire_date"), as_of))
    flagged = mark_duplicates(raw.select(*RAW_FIELDS), ["employee_id"], "is_duplicate")
    reason = when(col("is_duplicate"), "duplicate_id").otherwise(validation_error)
    return flagged.select(*RAW_FIELDS, reason.alias("reason"))
