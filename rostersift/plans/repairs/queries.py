"""Queries that suggest repairs for the dataset's current extract and stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.repairs import values
from rostersift.plans.repairs.emails import suggest_emails
from rostersift.plans.repairs.records import repair_records
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT, STORED
from rostersift.workspace import frees_steps


def recover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hire and birth dates that parse unambiguously in another common format."""
    return values.recover_unparsed_dates(
        CURRENT_EXTRACT.read(spark, data_dir).select("hire_date", "birth_date")
    )


@frees_steps
def email_domain_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed email domains that look like misspellings of a much more common one."""
    return values.suggest_domains(CURRENT_EXTRACT.read(spark, data_dir))


@frees_steps
def category_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments and statuses that look like misspellings of a much more common one."""
    return values.suggest_categories(
        CURRENT_EXTRACT.read(spark, data_dir).select("department", "status")
    )


@frees_steps
def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states that differ from the most frequent state for the same ZIP code."""
    return values.suggest_states(CURRENT_EXTRACT.read(spark, data_dir))


@frees_steps
def salary_unit_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest annual amounts for stored salaries entered in the wrong unit, such as hourly, monthly or cents."""
    return values.suggest_salaries(STORED.read(spark, data_dir))


@frees_steps
def repair_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed emails, completing them with domains found in valid addresses."""
    return suggest_emails(CURRENT_EXTRACT.read(spark, data_dir))


@frees_steps
def repair_rejects(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Repair the IDs, emails and hire dates of rejected records, and flag unique key conflicts."""
    return repair_records(CURRENT_EXTRACT.read(spark, data_dir), as_of)
