"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import logging
from argparse import Namespace
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rostersift.catalog import QUERIES
from rostersift.plans.audit.reports import run_audit
from rostersift.plans.changes.upsert import run_upsert
from rostersift.plans.cleaning.extract import clean_extract
from rostersift.plans.loading import file_checks
from rostersift.plans.loading.csv_loads import load_all_files, load_new_files
from rostersift.plans.loading.file_repairs import repair_deliveries
from rostersift.plans.loading.guarded_loads import (
    describe_load,
    load_and_audit,
    load_within_rules,
    publish_if_sound,
)
from rostersift.plans.repairs.records import repair_records
from rostersift.plans.schema import RAW_SCHEMA, UPDATE_SCHEMA
from rostersift.plans.targets import database_table, employee_table
from rostersift.plans.workforce.deidentify import publish_deidentified
from rostersift.sources.deliveries import read_deliveries, read_lines, stream_deliveries
from rostersift.sources.exports import CsvExport, Export, PartitionedExport
from rostersift.sources.files import escape_glob
from rostersift.sources.jdbc import Database, DatabaseTable, get_configured_database
from rostersift.sources.tables import Table, Warehouse
from rostersift.streaming.ingest import start_csv_ingest

log = logging.getLogger(__name__)


class CommandError(Exception):
    """Raised with a user-facing message when a command cannot complete."""


def load(spark: SparkSession, options: Namespace) -> None:
    """Clean all CSV files in the inbox as one extract and overwrite the table with the result."""
    report = load_all_files(spark, options.inbox, _table(spark, options), options.as_of)
    if options.warehouse:
        report.save(
            Warehouse(spark, options.warehouse).table(f"{options.table}_report")
        )


def load_checked(spark: SparkSession, options: Namespace) -> None:
    """Like load, but preserve the table definition and quarantine rows that violate its constraints."""
    target = _table(spark, options, keep_definition=True)
    rejects_table = Warehouse(spark, options.warehouse).table(
        f"{options.table}_rejects"
    )
    load_within_rules(
        clean_extract(_read_raw_records(spark, options), options.as_of),
        target,
        rejects_table,
        datetime.now(),
    )
    log.info(
        "loaded %d rows and set %d aside in %s",
        target.count(),
        rejects_table.count(),
        rejects_table.location(),
    )


def load_audited(spark: SparkSession, options: Namespace) -> None:
    """Overwrite one database table with the clean rows and another with the rejected rows, and audit both."""
    target = _get_database_table(spark, options)
    rejects_table = DatabaseTable(
        spark, target.database, f"{options.table.removesuffix('_clean')}_rejected"
    )
    metrics_df = load_and_audit(
        _read_raw_records(spark, options), target, rejects_table, options.as_of
    )
    metrics_df.orderBy("report", "item").show(options.rows, truncate=False)


def load_new(spark: SparkSession, options: Namespace) -> None:
    """Incrementally merge CSV files that have not been loaded yet into a warehouse table."""
    warehouse = _require_warehouse(spark, options)
    target = warehouse.table(options.table, bucket_by=["employee_id"])
    load_new_files(
        spark,
        options.inbox,
        target,
        warehouse.table(f"{options.table}_files"),
        options.as_of,
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Clean the inbox records and overwrite a warehouse table only if they pass the release checks."""
    warehouse = _require_warehouse(spark, options)
    checks_table = warehouse.table(f"{options.table}_checks")
    clean_df = clean_extract(_read_raw_records(spark, options), options.as_of)
    published = publish_if_sound(
        clean_df,
        warehouse.table(options.table),
        checks_table,
        options.as_of,
        options.max_failure_pct,
    )
    checks_table.read().show(truncate=False)
    if not published:
        raise CommandError(
            "The new rows failed a release check and were not published."
        )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert raw updates into a table created by load-checked, and quarantine the invalid ones."""
    updates_df = spark.read.schema(UPDATE_SCHEMA).parquet(escape_glob(options.updates))
    target = _table(spark, options)
    quarantine = Warehouse(spark, options.warehouse).table(
        f"{options.table}_invalid_updates"
    )
    run_upsert(updates_df, target, quarantine, options.as_of, datetime.now())
    log.info(
        "the table holds %d rows, and the quarantine %d",
        target.count(),
        quarantine.count(),
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming CSV files, staging valid records in the warehouse and quarantining the rest."""
    stream_df = stream_deliveries(spark, options.inbox, RAW_SCHEMA)
    staged = start_csv_ingest(
        stream_df, Warehouse(spark, options.warehouse), options.as_of, options.every
    ).finish()
    log.info("%d records are staged", staged.count())


def check_files(spark: SparkSession, options: Namespace) -> None:
    """Report invalid headers and malformed lines in the inbox, and quarantine those lines with their line numbers."""
    quarantine = Warehouse(spark, options.warehouse).table("faulty_lines")
    report_df = file_checks.check_files(read_lines(spark, options.inbox), quarantine)
    report_df.orderBy("header_ok", "file_name").show(options.rows, truncate=False)
    log.info("%d faulty lines are in %s", quarantine.count(), quarantine.location())


def repair_files(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the inbox records in the standard layout, quarantine malformed lines, and print the output path."""
    sink = CsvExport(spark, options.destination)
    quarantine = Warehouse(spark, options.warehouse).table("damaged_lines")
    outcome_counts = (
        repair_deliveries(read_lines(spark, options.inbox), sink, quarantine)
        .groupBy("outcome")
        .count()
    )
    log.info("records by outcome: %s", dict(outcome_counts.collect()))
    print(sink.location())


def repair(spark: SparkSession, options: Namespace) -> None:
    """Repair rejected inbox records where possible and write them as CSV files for re-ingestion."""
    repaired_df = repair_records(_read_raw_records(spark, options), options.as_of)
    sink = CsvExport(spark, options.destination)
    sink.replace(repaired_df.where("clash IS NULL").drop("clash"))
    log.info(
        "%d records are withheld, as another has their id or email",
        repaired_df.where("clash IS NOT NULL").count(),
    )
    print(sink.location())


def audit(spark: SparkSession, options: Namespace) -> None:
    """Print the ten audit reports on a table, without changing it."""
    result = run_audit(
        _table(spark, options).read(),
        Warehouse(spark, options.warehouse),
        options.as_of,
    )
    result.figures.show(options.rows, truncate=False)
    result.preview.show(truncate=False)


def check_table(spark: SparkSession, options: Namespace) -> None:
    """Confirm that a database table can be read, and print its columns and row count."""
    describe_load(_get_database_table(spark, options)).drop("rows_written").show(
        options.rows, truncate=False
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a table as CSV, or as Parquet partitioned by the given columns, and print the output path."""
    output_dir = options.destination
    sink = (
        PartitionedExport(spark, output_dir, options.by)
        if options.by
        else CsvExport(spark, output_dir)
    )
    sink.replace(_table(spark, options).read())
    print(sink.location())


def deidentify(spark: SparkSession, options: Namespace) -> None:
    """Export a pseudonymized table for analysts, with at least five employees per group, and print the output path."""
    if not options.secret_file:
        raise CommandError("The secret file is empty.")
    sink = Export(spark, options.destination)
    report_table = Warehouse(spark, options.warehouse).table("release_report")
    publish_deidentified(
        _table(spark, options).read(), sink, report_table, options.secret_file
    )
    log.info(
        "rows by outcome and level: %s",
        [tuple(row) for row in report_table.read().collect()],
    )
    print(sink.location())


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List a warehouse table's obsolete directories without deleting them."""
    for folder in (
        Warehouse(spark, options.warehouse)
        .table(options.table)
        .superseded_folders(options.keep)
    ):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a dataset directory, print the result, and save it if --warehouse is set."""
    query_fn = QUERIES[options.name]
    available_args = {
        "as_of": options.as_of,
        "output": options.warehouse,
        "database": _resolve_database(spark, options),
    }
    query_params = inspect.signature(query_fn).parameters
    if available_args["database"] and "database" not in query_params:
        if options.jdbc_url:
            raise CommandError(f"The query {options.name} cannot use a database.")
        log.warning("the query %s does not use the session's database", options.name)
    result_df = query_fn(
        spark,
        options.data_dir,
        **{
            name: available_args[name]
            for name in available_args
            if name in query_params
        },
    )
    if options.warehouse:
        table = Warehouse(spark, options.warehouse).table(f"results/{options.name}")
        table.replace(result_df)
        result_df = table.read()
    result_df.show(options.rows, truncate=False)


def _read_raw_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_deliveries(spark, options.inbox, RAW_SCHEMA)


def _table(
    spark: SparkSession, options: Namespace, keep_definition: bool = False
) -> Table:
    database = _resolve_database(spark, options)
    if not database and not options.warehouse:
        raise CommandError("Say where the table is, with --jdbc-url or --warehouse.")
    return employee_table(
        Warehouse(spark, options.warehouse), options.table, database, keep_definition
    )


def _get_database_table(spark: SparkSession, options: Namespace) -> DatabaseTable:
    if not (database := _resolve_database(spark, options)):
        raise CommandError("Name the database with --jdbc-url.")
    return database_table(spark, options.table, database)


def _require_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if get_configured_database(spark):
        raise CommandError(
            f"{options.command} writes only to the warehouse, but the session names a database."
        )
    return Warehouse(spark, options.warehouse)


def _resolve_database(spark: SparkSession, options: Namespace) -> Database | None:
    """Resolve the database from ``--jdbc-url``, falling back to the session config, and apply CLI overrides."""
    database = (
        Database(options.jdbc_url)
        if options.jdbc_url
        else get_configured_database(spark)
    )
    if database is None:
        return None
    properties = {**database.properties, **options.jdbc_properties}
    return replace(
        database,
        properties=properties,
        connections=options.jdbc_connections or database.connections,
    )
