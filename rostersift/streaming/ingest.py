"""Streaming ingestion into the staging tables, the update log and the employee table."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame

from rostersift.plans.changes.upsert import merge_winners, winning_updates
from rostersift.plans.cleaning.fields import get_accepted_records, rejected_records
from rostersift.sources.tables import Table, Warehouse
from rostersift.streaming.runner import (
    StreamJob,
    build_append_writer,
    for_each_batch,
    read_appended,
    start_job,
)


def start_csv_ingest(
    raw_df: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append cleaned valid records to ``staged_employees`` and invalid records to ``rejected_records``."""
    accepted_df = get_accepted_records(raw_df, as_of)
    rejected_df = rejected_records(raw_df, as_of)
    tables = {"staged_employees": accepted_df, "rejected_records": rejected_df}
    writers = {
        name: build_append_writer(df, warehouse, name) for name, df in tables.items()
    }
    return start_job(
        warehouse,
        writers,
        lambda: read_appended(warehouse, "staged_employees", accepted_df.schema),
        trigger_interval,
    )


def start_update_log(
    updates_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamJob:
    """Deduplicate updates by id and append the first occurrence of each to ``update_log``.

    Duplicates can arrive at any time, so the state store retains every id, but no other columns. Each Arrow
    batch is deduplicated before the shuffle, so a heavily duplicated message does not overload one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].fill_null(-(2**63)), return_index=True)[1]
            )

    deduplicated_df = updates_df.mapInArrow(
        deduplicate_batches, updates_df.schema
    ).dropDuplicates(["update_id"])
    writers = {
        "update_log": build_append_writer(deduplicated_df, warehouse, "update_log")
    }
    return start_job(
        warehouse,
        writers,
        lambda: read_appended(warehouse, "update_log", updates_df.schema),
        trigger_interval,
    )


def start_upsert(
    updates_df: DataFrame,
    target: Table,
    warehouse: Warehouse,
    as_of: date,
    load_time: datetime,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Upsert valid updates into ``target`` and append invalid ones, including duplicates, to ``rejected_updates``.

    The state store holds the latest valid update per employee. Each micro-batch merges only those updates,
    so a late update never overwrites a newer one, even if both have the same timestamp.
    """

    def upsert_batch(latest_df: DataFrame, _batch_id: int) -> None:
        merge_winners(latest_df, target, load_time)

    writers = {
        "employees": for_each_batch(winning_updates(updates_df, as_of), upsert_batch),
        "rejected_updates": build_append_writer(
            rejected_records(updates_df, as_of), warehouse, "rejected_updates"
        ),
    }
    return start_job(warehouse, writers, target.read, trigger_interval)
