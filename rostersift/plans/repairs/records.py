"""Repairs for rejected records, so that their owners only need to confirm and resubmit them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    regexp_extract,
    when,
)

from rostersift.functions.conditions import first_matching_label, matching_labels
from rostersift.functions.dates import day_readings, unambiguous_date, sorts_after
from rostersift.functions.numbers import to_integer
from rostersift.operators.rows import dedupe_by_key
from rostersift.operators.skew import prefilter, skew_join
from rostersift.plans.cleaning.fields import cleaned, rejection_reason
from rostersift.plans.repairs.emails import suggest_emails
from rostersift.plans.schema import RAW_FIELDS, TARGET_RULES
from rostersift.workspace import materialize

# Matches an employee ID in badge format (E-17) or spreadsheet format (17.0).
_DECORATED_ID_PATTERN = r"^\s*(?:E-)?([0-9]+)(?:\.0+)?\s*\z"


def repair_records(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Return the rejected records that pass cleaning once their ID, email or hire date is repaired.

    The output contains the raw records with those fields replaced, the original rejection ``reason``
    and the comma-separated ``repaired_fields``. Rows dropped by ID deduplication are never restored.

    ``clash`` names the unique column, if any, whose value also occurs in a clean or another repaired record.
    A load that checks constraints would reject both, so only records without a conflict can be resubmitted.
    """
    reason = rejection_reason(sorts_after(col("hire_date"), as_of))
    deduped_df = dedupe_by_key(raw_df.select(*RAW_FIELDS), ["employee_id"])
    validated_df = materialize(deduped_df.withColumn("reason", reason))
    rejected_df = validated_df.where("reason IS NOT NULL")

    email_repairs_df = materialize(
        suggest_emails(raw_df).selectExpr("raw_email AS email", "repaired_email")
    )
    candidates_df = skew_join(rejected_df, email_repairs_df, ["email"], "left").join(
        _find_repairable_ids(validated_df), "employee_id", "left"
    )
    hire_date = unambiguous_date(day_readings(col("hire_date"))).cast("string")
    repairs = {
        "employee_id": col("repaired_id"),
        "email": col("repaired_email"),
        "hire_date": when(cleaned("hire_date").isNull(), hire_date),
    }
    repaired_fields = concat_ws(
        ",",
        *matching_labels(
            {name: repair.isNotNull() for name, repair in repairs.items()}
        ),
    )
    repaired_values = {name: coalesce(repair, name) for name, repair in repairs.items()}
    repaired_df = candidates_df.withColumns(
        {**repaired_values, "repaired_fields": repaired_fields}
    ).select(*RAW_FIELDS, "reason", "repaired_fields")
    # Materialize first, or Spark would inline every repair expression into each downstream check.
    return _flag_conflicts(
        materialize(repaired_df).where(reason.isNull()),
        validated_df.where("reason IS NULL"),
    )


def _flag_conflicts(repaired_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Flag unique key conflicts in ``clash``. IDs and emails are counted together, since no value can be both."""
    unique_keys = {key: cleaned(key).cast("string") for key in TARGET_RULES.unique}
    repaired_keys_df, clean_keys_df = (
        df.select(explode(array(*unique_keys.values())).alias("claim"))
        for df in (repaired_df, clean_df)
    )
    key_counts_df = (
        repaired_keys_df.union(prefilter(clean_keys_df, repaired_keys_df, ["claim"]))
        .groupBy("claim")
        .count()
    )
    flagged_df = repaired_df
    duplicate_keys_df = materialize(key_counts_df.where("count > 1"))
    for key, key_value in unique_keys.items():
        conflicts_df = duplicate_keys_df.toDF("claim", f"{key}_holders")
        flagged_df = skew_join(
            flagged_df.withColumn("claim", key_value), conflicts_df, ["claim"], "left"
        )
    conflicting_key = first_matching_label(
        {key: isnotnull(f"{key}_holders") for key in unique_keys}
    )
    return flagged_df.select(*repaired_df.columns, conflicting_key.alias("clash"))


def _find_repairable_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ``repaired_id`` of each formatted ``employee_id``, unless another raw ID parses to the same number."""
    numeric_id = coalesce(
        cleaned("employee_id"),
        to_integer(regexp_extract("employee_id", _DECORATED_ID_PATTERN, 1)),
    )
    id_variants_df = raw_df.groupBy(numeric_id.alias("number")).agg(
        F.min("employee_id").alias("employee_id"),
        F.max("employee_id").alias("last_spelling"),
    )
    unambiguous_df = id_variants_df.where(
        "number IS NOT NULL AND employee_id = last_spelling"
    )
    return unambiguous_df.where(cleaned("employee_id").isNull()).selectExpr(
        "employee_id", "string(number) AS repaired_id"
    )
