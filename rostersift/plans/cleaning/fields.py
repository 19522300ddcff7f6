"""Field-level cleaning rules shared by all jobs that read raw employee records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rostersift.functions.conditions import first_matching_label
from rostersift.functions.dates import decimal_years, to_day, whole_years
from rostersift.functions.numbers import Band, assign_band, to_integer, to_money
from rostersift.functions.text import (
    category,
    email_domain,
    concat_names,
    proper_case,
    proper_label,
    to_email,
)
from rostersift.operators.rows import conform_schema, require_fields
from rostersift.plans.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

# Allowed statuses; any other value defaults to the first.
STATUSES = ("Active", "Inactive", "Terminated")
ACTIVE, INACTIVE, TERMINATED = STATUSES
# Department names that are written in uppercase.
ACRONYMS = ("IT", "HR")
# Annual salary: below 50,000, 50,000 to 80,000 inclusive, and above 80,000.
SALARY_BANDS = (
    Band("Junior", 50_000),
    Band("Mid", 80_000, includes_limit=True),
    Band("Senior"),
)
# Band label used in reports when the salary is missing.
NO_BAND = "NULL"
# Order matters: the first missing or invalid field is the one named in the rejection reason.
REQUIRED_FIELDS = ("employee_id", "first_name", "last_name", "hire_date", "email")

# Fields that are not listed pass through unchanged.
FIELD_RULES: dict[str, Callable[[Column], Column]] = {
    "employee_id": to_integer,
    "first_name": proper_case,
    "last_name": proper_case,
    "email": to_email,
    "hire_date": to_day,
    "department": partial(proper_label, acronyms=ACRONYMS),
    "salary": to_money,
    "manager_id": to_integer,
    "birth_date": to_day,
    "status": partial(category, allowed=STATUSES, default=ACTIVE),
}


@cache
def cleaned(field: str) -> Column:
    """Return the cleaned value of a raw field, or null if it cannot be parsed."""
    return FIELD_RULES[field](col(field)) if field in FIELD_RULES else col(field)


def select_cleaned(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns, applying the cleaning rules to those passed by name."""
    return raw.select(
        *(
            cleaned(column).alias(column) if isinstance(column, str) else column
            for column in columns
        )
    )


def salary_band(salary: Column) -> Column:
    """Return the salary band (Junior, Mid or Senior), or null if the salary is null."""
    return assign_band(salary, SALARY_BANDS)


def derived_columns(as_of: date) -> dict[str, Column]:
    """Return expressions for the five columns derived from cleaned fields as of the given date."""
    return {
        "full_name": concat_names(col("first_name"), col("last_name")),
        "email_domain": email_domain(col("email")),
        "salary_band": salary_band(col("salary")),
        "age": whole_years(col("birth_date"), as_of),
        "tenure_years": decimal_years(col("hire_date"), as_of),
    }


def clean_fields(raw: DataFrame, as_of: date) -> DataFrame:
    """Convert raw records to the 20-column clean schema, keeping all rows and appending extra columns unchanged."""
    extra_fields = [field for field in raw.schema if field.name not in CLEAN_COLUMNS]
    enriched = raw.withColumns(
        {name: cleaned(name) for name in FIELD_RULES}
    ).withColumns(derived_columns(as_of))
    return conform_schema(enriched, StructType([*CLEAN_SCHEMA, *extra_fields]))


def rejection_reason(
    hired_in_future: Column, get_value: Callable[[str], Column] = cleaned
) -> Column:
    """Return the first applicable rejection reason (``future_hire_date``, then ``bad_<field>``), or null if valid.

    ``get_value`` returns a field's cleaned value; pass ``F.col`` for rows that are already clean.
    """
    null_checks = {f"bad_{name}": get_value(name).isNull() for name in REQUIRED_FIELDS}
    return first_matching_label({"future_hire_date": hired_in_future, **null_checks})


def get_accepted_records(raw: DataFrame, as_of: date) -> DataFrame:
    """Return cleaned records that have all required fields and were hired by ``as_of``. Does not deduplicate."""
    return require_fields(clean_fields(raw, as_of), REQUIRED_FIELDS).where(
        col("hire_date") <= lit(as_of)
    )


def rejected_records(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the raw records that `get_accepted_records` drops, with their rejection ``reason``."""
    reason = rejection_reason(cleaned("hire_date") > lit(as_of))
    return raw.withColumn("reason", reason).where("reason IS NOT NULL")
