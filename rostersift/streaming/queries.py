"""Streaming job entry points. Each job processes all available data in the dataset's tables, then stops."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.schema import (
    AS_OF,
    CSV_LINES,
    RAW_SCHEMA,
    STORED,
    UPDATES,
    start_of_day,
)
from rostersift.sources.deliveries import unpack_deliveries, stream_deliveries
from rostersift.sources.jdbc import Database
from rostersift.sources.tables import Warehouse
from rostersift.streaming.alerts import start_email_alerts, start_salary_alerts
from rostersift.streaming.ingest import start_csv_ingest, start_update_log, start_upsert
from rostersift.streaming.monitors import start_band_monitor, start_quality_monitor
from rostersift.workspace import frees_steps


@frees_steps
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Stream archived CSV deliveries from an inbox, quarantine invalid records, and stage and return valid ones."""
    warehouse = Warehouse(spark, output)
    inbox = unpack_deliveries(
        CSV_LINES.read(spark, data_dir), warehouse.folder("inbox") if output else None
    )
    return start_csv_ingest(
        stream_deliveries(spark, inbox, RAW_SCHEMA), warehouse, as_of
    ).finish()


def stream_dedupe_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log every update exactly once, regardless of duplicate or late delivery."""
    return start_update_log(
        UPDATES.stream(spark, data_dir), Warehouse(spark, output)
    ).finish()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Count data quality issues in incoming updates per day and source system."""
    return start_quality_monitor(
        UPDATES.stream(spark, data_dir), Warehouse(spark, output), as_of
    ).finish()


def stream_band_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the salary band distribution as updates move employees between bands."""
    return start_band_monitor(
        UPDATES.stream(spark, data_dir), Warehouse(spark, output)
    ).finish()


@frees_steps
def stream_email_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on every update whose email already belongs to another stored employee."""
    updates_df = UPDATES.stream(spark, data_dir)
    stored_df = STORED.read(spark, data_dir)
    return start_email_alerts(updates_df, stored_df, Warehouse(spark, output)).finish()


def stream_salary_jumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on salary changes above 20% between consecutive updates, revising alerts when late updates arrive."""
    return start_salary_alerts(
        UPDATES.stream(spark, data_dir), Warehouse(spark, output)
    ).finish()
