"""Count data quality defects in raw records and report how cleaning changes their values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from rostersift.functions.conditions import (
    any_of,
    explode_rows,
    conditional_counts,
    first_matching_label,
)
from rostersift.functions.dates import sorts_after
from rostersift.functions.numbers import percentage
from rostersift.functions.text import category, is_blank
from rostersift.operators.profile import unpivot_columns
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.extract import (
    nullify_fields_after,
    deduplicate_and_validate,
)
from rostersift.plans.cleaning.fields import FIELD_RULES, STATUSES, cleaned
from rostersift.plans.schema import CLEAN_SCHEMA
from rostersift.workspace import materialize


def count_defects(raw: DataFrame, as_of: date) -> DataFrame:
    """Return one row of defect counts for the unfiltered extract.

    Nulls are treated as empty strings, and values are not trimmed. The email check is approximate:
    it only requires a dot somewhere after the last ``@``.
    """
    email = col("email")
    defects = {
        "future_hire_dates": sorts_after(col("hire_date"), as_of),
        "missing_salaries": col("salary") == "",
        "currency_salaries": col("salary").contains("$"),
        "missing_addresses": col("address") == "",
        "invalid_emails": ~(
            email.contains("@") & substring_index(email, "@", -1).contains(".")
        ),
    }
    total_rows = count("*")
    unique_ids = count_distinct("employee_id")
    return raw.fillna("").agg(
        total_rows.alias("total_rows"),
        unique_ids.alias("unique_ids"),
        (total_rows - unique_ids).alias("duplicates"),
        *conditional_counts(defects),
    )


def score_teams(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the count of each defect and the percentage of defect-free records per manager."""
    defects = {
        "bad_emails": cleaned("email").isNull(),
        "bad_salaries": cleaned("salary").isNull(),
        "bad_hire_dates": coalesce(cleaned("hire_date") > lit(as_of), lit(True)),
        "missing_addresses": is_blank(col("address")),
    }
    flagged = raw.withColumns({"manager_id": cleaned("manager_id"), **defects})
    flags = {name: col(name) for name in defects}
    defect_free_pct = percentage(count_if(~any_of(flags.values())), count("*"))
    return flagged.groupBy("manager_id").agg(
        count("*").alias("row_count"),
        *conditional_counts(flags),
        defect_free_pct.alias("flawless_pct"),
    )


def list_changes(raw: DataFrame) -> DataFrame:
    """Return one row per value that is ``nulled``, ``defaulted`` or ``rewritten`` by the field rules.

    Successfully parsing a number or a date does not count as a change, whatever its raw format.
    """

    def get_comparable_value(field: str) -> Column:
        if isinstance(CLEAN_SCHEMA[field].dataType, StringType):
            return cleaned(field)
        return when(cleaned(field).isNotNull(), col(field))

    unpivoted = raw.select(
        col("employee_id").alias("raw_employee_id"),
        explode_rows(
            {
                "column_name": name,
                "raw_value": col(name),
                "clean_value": get_comparable_value(name),
            }
            for name in FIELD_RULES
        ),
    )
    change_type = first_matching_label(
        {
            "nulled": isnull("clean_value"),
            "defaulted": _is_defaulted(),
            "rewritten": lit(True),
        }
    )
    return unpivoted.where("raw_value IS DISTINCT FROM clean_value").withColumn(
        "change", change_type
    )


def list_spellings(raw: DataFrame) -> DataFrame:
    """List each distinct raw status and department, its cleaned value, and whether it fell back to the default."""
    unpivoted = unpivot_columns(raw.select("status", "department")).withColumnRenamed(
        "value", "raw_value"
    )
    status, department = (
        FIELD_RULES[name](col("raw_value")) for name in ("status", "department")
    )
    return unpivoted.groupBy("column_name", "raw_value").agg(
        when(col("column_name") == "status", status)
        .otherwise(department)
        .alias("clean_value"),
        _is_defaulted().alias("defaulted"),
        count("*").alias("row_count"),
    )


def list_id_collisions(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the valid records whose ids collide after cleaning.

    ``spellings`` is the number of raw variants of the id, and ``same_name`` is whether all have the same full name.
    """
    with_raw_id = nullify_fields_after(raw, "hire_date").withColumn(
        "raw_employee_id", col("employee_id")
    )
    validated = deduplicate_and_validate(with_raw_id, as_of, within=["raw_employee_id"])
    clean = materialize(
        validated.where("reason IS NULL").select(
            "employee_id", "raw_employee_id", "full_name", "email"
        )
    )
    id_stats = clean.groupBy("employee_id").agg(
        count("*").alias("spellings"),
        (F.min("full_name") == F.max("full_name")).alias("same_name"),
    )
    return skew_join(
        clean, materialize(id_stats.where("spellings > 1")), ["employee_id"]
    )


def _is_defaulted() -> Column:
    """Return whether ``raw_value`` is an unrecognized status."""
    return (col("column_name") == "status") & category(
        col("raw_value"), STATUSES
    ).isNull()
