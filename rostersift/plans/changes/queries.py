"""Jobs that read the dataset's update log, stored table, and prior and current extracts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.changes.extracts import apply_differences, measure_drift
from rostersift.plans.changes.feeds import (
    count_daily_defects,
    estimate_changed_employees,
    mark_spikes,
    measure_feed_lateness,
)
from rostersift.plans.changes.history import (
    assemble_golden_records,
    build_history,
    count_movements,
    headcount_by_month,
)
from rostersift.plans.cleaning.extract import clean_extract
from rostersift.plans.schema import (
    AS_OF,
    CURRENT_EXTRACT,
    PRIOR_EXTRACT,
    STORED,
    TARGET_TABLE,
    UPDATES,
    start_of_day,
)
from rostersift.sources.jdbc import (
    Database,
    get_configured_database,
    get_embedded_database,
)
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps


@frees_steps
def extract_diff(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Load the prior extract into the target table, then apply the current extract's inserts, updates and deletes."""
    target = Warehouse(spark, output).table(TARGET_TABLE)
    target.replace(clean_extract(PRIOR_EXTRACT.read(spark, data_dir), as_of))
    return apply_differences(
        clean_extract(CURRENT_EXTRACT.read(spark, data_dir), as_of), target
    )


def extract_drift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure distribution drift in department, status, salary band, state and email domain since the prior extract."""
    prior, current = (
        clean_extract(table.read(spark, data_dir), as_of)
        for table in (PRIOR_EXTRACT, CURRENT_EXTRACT)
    )
    return measure_drift(prior, current)


@frees_steps
def employee_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each employee's department, title, salary, manager and status."""
    history = Warehouse(spark, output).table("employee_history")
    history.replace(build_history(UPDATES.read(spark, data_dir)))
    return history.read()


@frees_steps
def workforce_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's transfers, terminations, rehires and pay changes per month."""
    return count_movements(UPDATES.read(spark, data_dir))


def golden_record(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build each employee's golden record from the latest valid value of every field."""
    return assemble_golden_records(UPDATES.read(spark, data_dir), as_of)


def month_end_headcount(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconstruct month-end headcount and payroll for the last full year."""
    return headcount_by_month(UPDATES.read(spark, data_dir), as_of.year - 1)


@frees_steps
def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery latency, frequency and out-of-order arrival for each source system."""
    return measure_feed_lateness(UPDATES.read(spark, data_dir))


def approx_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees each source system changed per day and over the trailing 30 days."""
    return estimate_changed_employees(UPDATES.read(spark, data_dir))


def defect_spikes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Flag spikes in each source system's daily defects relative to the previous four weeks."""
    return mark_spikes(count_daily_defects(UPDATES.read(spark, data_dir), as_of))
