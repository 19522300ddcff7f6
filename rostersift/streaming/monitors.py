"""Streaming jobs that maintain live metrics on the update stream."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from rostersift.operators.summaries import with_shares
from rostersift.plans.changes.feeds import count_daily_defects
from rostersift.plans.changes.history import select_updates_with_id
from rostersift.plans.changes.upsert import UPDATE_ORDER, latest_per
from rostersift.plans.cleaning.fields import NO_BAND, salary_band
from rostersift.sources.tables import FolderTable, Warehouse
from rostersift.streaming.runner import StreamJob, for_each_batch, start_job
from rostersift.workspace import materialize

DISTRIBUTION_SCHEMA = "salary_band string, employees bigint, pct decimal(4,1)"


def start_quality_monitor(
    updates_df: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``daily_quality``: defect counts by change date and source system, including redeliveries."""
    counts_df = count_daily_defects(updates_df, as_of)
    table = warehouse.table("daily_quality", counts_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, ["change_day", "source_system"], batch_id=batch_id)

    return start_job(
        warehouse,
        {"daily_quality": for_each_batch(counts_df, upsert_batch)},
        table.read,
        trigger_interval,
    )


def start_band_monitor(
    updates_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain ``band_distribution``: the headcount per salary band, based on each employee's latest update."""
    band = coalesce(salary_band(col("salary")), lit(NO_BAND)).alias("salary_band")
    banded_df = select_updates_with_id(updates_df, "salary").select(
        "employee_id", *UPDATE_ORDER, band
    )
    members = warehouse.table(
        "employee_bands", banded_df.schema, bucket_by=["employee_id"]
    )
    distribution = warehouse.table("band_distribution", DISTRIBUTION_SCHEMA)
    process_batch = partial(
        move_between_bands, members=members, distribution=distribution
    )
    writers = {"band_distribution": for_each_batch(banded_df, process_batch)}
    return start_job(warehouse, writers, distribution.read, trigger_interval)


def move_between_bands(
    batch: DataFrame, batch_id: int, members: FolderTable, distribution: FolderTable
) -> None:
    """Incrementally update the salary band distribution from a micro-batch, without a full recount.

    The deltas are derived from ``members``, so that table is written last. If the job fails
    between the two writes, the replay skips the distribution write.
    """
    if members.has_batch(batch_id):
        return
    latest_df = materialize(latest_per(batch, ["employee_id"]))
    previous_state = struct(*UPDATE_ORDER, "salary_band").alias("old")
    existing_df = members.read_around(latest_df, ["employee_id"]).select(
        "employee_id", previous_state
    )
    is_newer = isnull("old") | (struct(*UPDATE_ORDER, "salary_band") > col("old"))
    changes_df = materialize(
        latest_df.join(existing_df, "employee_id", "left").where(is_newer)
    )

    if not distribution.has_batch(batch_id):
        counts_and_deltas_df = (
            distribution.read()
            .select("salary_band", "employees")
            .union(changes_df.selectExpr("salary_band", "1L"))
            .union(
                changes_df.where("old IS NOT NULL").selectExpr("old.salary_band", "-1L")
            )
        )
        counts_df = (
            counts_and_deltas_df.groupBy("salary_band")
            .agg(F.sum("employees").alias("employees"))
            .where("employees > 0")
        )
        distribution.replace(with_shares(counts_df, "employees"), batch_id)
    members.merge(changes_df.select(*batch.columns), ["employee_id"], batch_id=batch_id)
