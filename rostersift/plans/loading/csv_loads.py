"""Full and incremental loads of the employee table from an inbox of CSV deliveries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, rank

from rostersift.plans.cleaning.extract import deduplicate_and_validate
from rostersift.plans.cleaning.jobs import CleaningReport, run_cleaning
from rostersift.plans.schema import CLEAN_COLUMNS, RAW_SCHEMA
from rostersift.sources.constants import constant_rows
from rostersift.sources.deliveries import list_deliveries, read_deliveries
from rostersift.sources.tables import FolderTable, Table
from rostersift.workspace import materialize, temporary_results

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
LEDGER_SCHEMA = "file_name string, records bigint, clean_rows bigint"


def load_all_files(
    spark: SparkSession, inbox: str, target: Table, as_of: date
) -> CleaningReport:
    """Clean all inbox files as one extract and overwrite the target, so a redelivered file has no effect."""
    return run_cleaning(read_deliveries(spark, inbox, RAW_SCHEMA), target, as_of)


def load_new_files(
    spark: SparkSession,
    inbox: str,
    target: FolderTable,
    ledger: FolderTable,
    as_of: date,
    files_per_step: int = FILES_PER_BATCH,
) -> int:
    """Upsert all deliveries not yet in the ledger, in batches of ``files_per_step``, and return the file count.

    Each file is cleaned independently, and an employee's rows come from the greatest file name that
    has any, so arrival order does not matter. The ledger is written last: after an interruption the
    same files are merged again, which is safe because the merge is idempotent.
    """
    deliveries = list_deliveries(spark, inbox)
    loaded_count = 0
    while True:
        unprocessed = (
            deliveries.join(ledger.read(), "file_name", "left_anti")
            if ledger.exists()
            else deliveries
        )
        # This collects one path per file to the driver, which Spark needs anyway to plan the read.
        batch = unprocessed.orderBy("file_name").take(files_per_step)
        if batch or not target.exists():
            with temporary_results():
                _load_batch(inbox, batch, target, ledger, as_of)
            loaded_count += len(batch)
            log.info("loaded %d new files", loaded_count)
        if len(batch) < files_per_step:
            return loaded_count


def _load_batch(
    inbox: str,
    batch: Sequence[Row],
    target: FolderTable,
    ledger: FolderTable,
    as_of: date,
) -> None:
    raw = read_deliveries(
        target.spark, inbox, RAW_SCHEMA, only=[delivery.path for delivery in batch]
    )
    validated = materialize(deduplicate_and_validate(raw, as_of, within=["file_name"]))
    clean = validated.where("reason IS NULL").select(*CLEAN_COLUMNS, "file_name")
    target.merge(_keep_latest_file_rows(clean, target), ["employee_id"])
    ledger.merge(
        _build_ledger_entries([delivery.file_name for delivery in batch], validated),
        ["file_name"],
    )


def _build_ledger_entries(file_names: Sequence[str], validated: DataFrame) -> DataFrame:
    """Return the ``records`` and ``clean_rows`` counts for each file, including files with no records."""
    zero_counts = constant_rows(
        validated.sparkSession, [(name, 0, 0) for name in file_names], LEDGER_SCHEMA
    )
    counts = zero_counts.union(
        validated.select("file_name", "copies", isnull("reason").cast("bigint"))
    )
    return counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in ("records", "clean_rows"))
    )


def _keep_latest_file_rows(clean: DataFrame, target: FolderTable) -> DataFrame:
    """Keep each employee's rows from the latest new file by name, unless the target has rows from a later one."""
    file_rank = rank().over(
        Window.partitionBy("employee_id").orderBy(desc("file_name"))
    )
    latest_rows = (
        clean.withColumn("precedence", file_rank)
        .where("precedence = 1")
        .drop("precedence")
    )
    if not target.exists():
        return latest_rows
    existing_rows = target.read_around(clean, ["employee_id"])
    existing_files = existing_rows.groupBy("employee_id").agg(
        F.max("file_name").alias("held_from")
    )
    joined = latest_rows.join(existing_files, "employee_id", "left")
    return joined.where("held_from IS NULL OR file_name >= held_from").drop("held_from")
