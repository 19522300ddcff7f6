"""Data profiling queries on the dataset's current raw extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.operators import profile, sketches
from rostersift.operators.compare import find_key_conflicts
from rostersift.plans.profiling.defects import (
    count_defects,
    list_changes,
    list_id_collisions,
    list_spellings,
    score_teams,
)
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT
from rostersift.workspace import frees_steps

FORMATTED_FIELDS = (
    "employee_id",
    "manager_id",
    "hire_date",
    "birth_date",
    "salary",
    "state",
    "zip_code",
)
SPREAD_OUT_FIELDS = (
    "employee_id",
    "email",
    "manager_id",
    "hire_date",
    "birth_date",
    "address",
)


def defect_census(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count duplicate IDs, future hire dates, missing and formatted salaries, missing addresses and invalid emails."""
    return count_defects(CURRENT_EXTRACT.read(spark, data_dir), as_of)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count, exact distinct count, value lengths and most frequent value."""
    return profile.column_profile(CURRENT_EXTRACT.read(spark, data_dir))


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return sketches.approx_distinct_counts(CURRENT_EXTRACT.read(spark, data_dir))


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns in the raw ID, date, salary and postal fields."""
    return profile.count_value_patterns(
        CURRENT_EXTRACT.read(spark, data_dir).select(*FORMATTED_FIELDS)
    )


@frees_steps
def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and hot keys: values that occur in at least 0.1% of rows in high-cardinality columns."""
    return sketches.frequent_values(
        CURRENT_EXTRACT.read(spark, data_dir).select(*SPREAD_OUT_FIELDS),
        min_share=0.001,
    )


@frees_steps
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicate ID, report whether its rows are exact duplicates or which fields conflict."""
    return find_key_conflicts(CURRENT_EXTRACT.read(spark, data_dir), "employee_id")


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that cleaning rewrites, replaces with a default or sets to null."""
    return list_changes(CURRENT_EXTRACT.read(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw status and department spellings to their cleaned values, flagging statuses that default to Active."""
    return list_spellings(CURRENT_EXTRACT.read(spark, data_dir))


def team_quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score data quality per manager, so that corrections can be routed to the record owners."""
    return score_teams(CURRENT_EXTRACT.read(spark, data_dir), as_of)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of missing fields, to help identify the form or feed that drops them."""
    return profile.count_missing_patterns(CURRENT_EXTRACT.read(spark, data_dir))


@frees_steps
def id_collisions(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List clean records whose IDs, such as 7 and 007, pass deduplication but collide once cast to integers."""
    return list_id_collisions(CURRENT_EXTRACT.read(spark, data_dir), as_of)
