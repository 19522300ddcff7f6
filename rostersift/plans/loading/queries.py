"""Load and export queries over the dataset's tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rostersift.functions.numbers import PAYROLL_TYPE
from rostersift.plans.cleaning.extract import clean_extract
from rostersift.plans.loading.csv_loads import load_all_files, load_new_files
from rostersift.plans.loading.file_checks import check_files, find_overlaps
from rostersift.plans.loading.file_repairs import repair_deliveries
from rostersift.plans.schema import (
    AS_OF,
    CLEAN_COLUMNS,
    CSV_LINES,
    CURRENT_EXTRACT,
    RAW_SCHEMA,
    REJECTED_TABLE,
    STORED,
    TARGET_RULES,
    TARGET_TABLE,
    start_of_day,
)
from rostersift.sources.deliveries import read_deliveries, unpack_deliveries
from rostersift.sources.exports import CsvExport, PartitionedExport
from rostersift.sources.jdbc import Database, DatabaseTable
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived deliveries and read them as CSV into the 15 raw string columns."""
    inbox = unpack_deliveries(CSV_LINES.read(spark, data_dir))
    return read_deliveries(spark, inbox, RAW_SCHEMA).drop("file_name")


@frees_steps
def csv_file_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file's header and lines, and quarantine the malformed lines."""
    return check_files(
        CSV_LINES.read(spark, data_dir), Warehouse(spark, output).table("faulty_lines")
    )


@frees_steps
def csv_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were fully or partially redelivered under another name."""
    return find_overlaps(CSV_LINES.read(spark, data_dir))


@frees_steps
def incremental_csv_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Unpack the deliveries in two batches, upsert only the new files after each, and return the target table."""
    lines = CSV_LINES.read(spark, data_dir)
    warehouse = Warehouse(spark, output)
    target = warehouse.table("employees_by_file", bucket_by=["employee_id"])
    ledger = warehouse.table("loaded_files")
    inbox = None
    is_first_batch = F.hash("file_name") < 0
    for batch_filter in (is_first_batch, ~is_first_batch):
        inbox = unpack_deliveries(lines.where(batch_filter), inbox)
        load_new_files(spark, inbox, target, ledger, as_of)
    return target.read()


def repair_csv_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the deliveries in the standard layout, quarantine damaged lines, and return every record's outcome."""
    warehouse = Warehouse(spark, output)
    export = CsvExport(spark, warehouse.folder("repaired_deliveries"))
    return repair_deliveries(
        CSV_LINES.read(spark, data_dir), export, warehouse.table("damaged_lines")
    )


def csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored employees to CSV without their timestamp columns, and read the files back."""
    export = CsvExport(spark, Warehouse(spark, output).folder("employees_csv"))
    export.replace(STORED.read(spark, data_dir).select(*CLEAN_COLUMNS))
    return export.read()


def partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored employees partitioned by department and status, then read back and total each partition."""
    partition_columns = ["department", "status"]
    export = PartitionedExport(
        spark, Warehouse(spark, output).folder("employees_sliced"), by=partition_columns
    )
    export.replace(STORED.read(spark, data_dir))
    totals = [
        count("*").alias("row_count"),
        F.sum("salary").cast(PAYROLL_TYPE).alias("payroll"),
    ]
    return export.read().groupBy(*partition_columns).agg(*totals)
