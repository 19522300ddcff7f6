"""Cleaning jobs for the dataset's current extract: the full pipeline, its reports, and individual rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostersift.operators import rows
from rostersift.plans.cleaning.extract import count_invalid_emails, build_filter_funnel
from rostersift.plans.cleaning.fields import (
    REQUIRED_FIELDS,
    clean_fields,
    derived_columns,
    select_cleaned,
)
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT, REJECTED_TABLE, TARGET_TABLE
from rostersift.sources.jdbc import Database, DatabaseTable, get_configured_database
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps


def stage_funnel(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report the removed and remaining row counts for each of the three filters."""
    return build_filter_funnel(CURRENT_EXTRACT.read(spark, data_dir), as_of)


def invalid_email_count(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count malformed raw emails after removing duplicates and future hires."""
    return count_invalid_emails(CURRENT_EXTRACT.read(spark, data_dir), as_of)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate raw records by their unparsed employee id."""
    return rows.dedupe_by_key(CURRENT_EXTRACT.read(spark, data_dir), ["employee_id"])


def drop_future_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Keep raw records whose hire date is null or, compared as a string, on or before the as-of date."""
    return rows.drop_future_dates(
        CURRENT_EXTRACT.read(spark, data_dir), "hire_date", as_of
    )


def conform_schema(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Conform records to the employee table schema without dropping any rows."""
    return clean_fields(CURRENT_EXTRACT.read(spark, data_dir), as_of)


def require_fields(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Keep cleaned records that have an id, first and last name, hire date and email."""
    return rows.require_fields(conform_schema(spark, data_dir, as_of), REQUIRED_FIELDS)


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names, email, department and status, and derive full name and email domain."""
    fields = ["first_name", "last_name", "email", "department", "status"]
    return _apply_cleaning_rules(
        spark, data_dir, fields, ["full_name", "email_domain"]
    ).select(
        col("raw_employee_id").alias("employee_id"),
        *(
            "first_name",
            "last_name",
            "full_name",
            "email",
            "email_domain",
            "department",
            "status",
        ),
    )


def parse_typed_fields(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Parse ids, salary and dates into typed columns, and derive age, tenure and salary band."""
    fields = ["employee_id", "manager_id", "salary", "hire_date", "birth_date"]
    return _apply_cleaning_rules(
        spark, data_dir, fields, ["age", "tenure_years", "salary_band"], as_of
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim first and last names and convert them to proper case."""
    return _apply_cleaning_rules(spark, data_dir, ["first_name", "last_name"])


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase emails, replacing malformed ones with null."""
    return _apply_cleaning_rules(spark, data_dir, ["email"])


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert department names to proper case, with IT and HR in uppercase."""
    return _apply_cleaning_rules(spark, data_dir, ["department"])


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map statuses to Active, Inactive or Terminated; unknown values default to Active."""
    return _apply_cleaning_rules(spark, data_dir, ["status"])


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salaries to two decimal places, ignoring currency symbols, commas and quotes."""
    return _apply_cleaning_rules(spark, data_dir, ["salary"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hire and birth dates strictly as yyyy-MM-dd."""
    return _apply_cleaning_rules(spark, data_dir, ["hire_date", "birth_date"])


def derive_age(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute age in completed years."""
    return _apply_cleaning_rules(spark, data_dir, ["birth_date"], ["age"], as_of)


def derive_tenure(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute tenure in years to one decimal place."""
    return _apply_cleaning_rules(
        spark, data_dir, ["hire_date"], ["tenure_years"], as_of
    )


def assign_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each salary to the Junior, Mid or Senior band."""
    return _apply_cleaning_rules(spark, data_dir, ["salary"], ["salary_band"])


def derive_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the cleaned first and last names into a full name."""
    return _apply_cleaning_rules(
        spark, data_dir, ["first_name", "last_name"], ["full_name"]
    )


def derive_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each cleaned email."""
    return _apply_cleaning_rules(spark, data_dir, ["email"], ["email_domain"])


def _apply_cleaning_rules(
    spark: SparkSession,
    data_dir: str,
    fields: list[str],
    derived: list[str] | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each record's raw id, the cleaned ``fields``, and any ``derived`` columns computed from them."""
    raw_id = col("employee_id").alias("raw_employee_id")
    records = select_cleaned(CURRENT_EXTRACT.read(spark, data_dir), raw_id, *fields)
    if not derived:
        return records
    derived_exprs = derived_columns(as_of)
    return records.select("*", *(derived_exprs[name].alias(name) for name in derived))
