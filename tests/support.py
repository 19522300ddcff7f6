"""Helpers for building small test inputs and comparing results. All people and addresses are fictional."""

import csv
import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostersift.definitions import build_sql_definition
from rostersift.operators.skew import HOT_KEY_SETTING
from rostersift.plans.schema import (
    CSV_LINES,
    CURRENT_EXTRACT,
    PRIOR_EXTRACT,
    RAW_FIELDS,
    REVIEWS,
    STORED,
    UPDATES,
)
from rostersift.sources.deliveries import PART_BYTES_SETTING

INPUT_TABLES = (CURRENT_EXTRACT, PRIOR_EXTRACT, CSV_LINES, STORED, UPDATES, REVIEWS)
HEADER = ",".join(RAW_FIELDS)
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SETTING: "9",
    PART_BYTES_SETTING: "2000",
}


class StoppedError(Exception):
    """Raised to simulate a job being killed."""


def raw_record(employee_id, **overrides):
    """Build a valid raw input record."""
    record = {
        "employee_id": employee_id,
        "first_name": "ada",
        "last_name": "LIND",
        "email": f"Ada{employee_id}@Example.com".replace(" ", ""),
        "hire_date": "2020-01-01",
        "job_title": "Clerk",
        "department": "hr",
        "salary": '"$61,250"',
        "manager_id": "1",
        "address": "1 Mill Road, Unit 2",
        "city": "Alden",
        "state": "NY",
        "zip_code": "01234",
        "birth_date": "1990-06-15",
        "status": "ACTIVE",
    }
    return record | overrides


def stored_record(employee_id, **overrides):
    """Build a valid row of the employee table."""
    record = raw_record(str(employee_id)) | {
        "employee_id": employee_id,
        "first_name": "Ada",
        "last_name": "Lind",
        "full_name": "Ada Lind",
        "email": f"ada{employee_id}@example.com",
        "email_domain": "example.com",
        "hire_date": date(2020, 1, 1),
        "department": "HR",
        "salary": Decimal("61250.00"),
        "salary_band": "Mid",
        "manager_id": None,
        "birth_date": date(1990, 6, 15),
        "age": 35,
        "tenure_years": Decimal("6.0"),
        "status": "Active",
        "created_at": datetime(2023, 1, 1),
        "updated_at": datetime(2024, 1, 1),
    }
    return record | overrides


def update_record(update_id, employee_id, day, **overrides):
    """Build a valid update, changed and received on the given day of March 2025."""
    timestamp = datetime(2025, 3, day)
    envelope = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "source_system": "payroll",
    }
    return envelope | raw_record(employee_id) | overrides


def csv_line(record):
    """Serialize a raw record as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [record[name] for name in RAW_FIELDS]
    )
    return buffer.getvalue()


def write_delivery(inbox, name, records):
    """Atomically write raw records to a CSV file in the inbox, so a watcher never sees a partial file."""
    temp_file = inbox / f".{name}"
    temp_file.write_text(
        "\n".join([HEADER, *map(csv_line, records)]) + "\n", encoding="utf-8"
    )
    temp_file.replace(inbox / name)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples using a Spark schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame with the rows spread across multiple partitions."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def add_file(data_dir, table, rows):
    """Add one Parquet file to a table in a dataset."""
    folder = Path(data_dir) / f"{table.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table.schema),
        folder / f"part-{len(list(folder.iterdir())):03}.parquet",
    )


def write_dataset(data_dir, rows_by_table, files=1):
    """Write each input table's rows as Parquet and return the dataset directory."""
    for table in INPUT_TABLES:
        for part in range(files):
            add_file(data_dir, table, rows_by_table.get(table.name, [])[part::files])
    return str(data_dir)


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter, so comparisons ignore order but not duplicates."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_column_mapping(spark, transform, cases, data_type="string"):
    """Assert that a column transform maps each key of ``cases`` to its value."""
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(map(tuple, input_df.select("value", transform(col("value"))).collect()))
        == cases
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@contextmanager
def spark_work(spark):
    """Yield a Counter, populated on exit with the number of Spark ``jobs`` and rows ``read`` and ``shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = list(
        map(
            sc.statusTracker().getJobInfo,
            sc.statusTracker().getJobIdsForGroup(job_group),
        )
    )
    metrics["jobs"] = len(jobs)
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def run_sql(data_dir, statement):
    """Run a SQL statement against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_definition(result_df, query_name, data_dir):
    """Assert that a result matches the output of the named query's reference SQL definition."""
    expected_columns, expected_rows = run_sql(
        data_dir, build_sql_definition(query_name)
    )
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stop_job(*args, **kwargs):
    """Raise StoppedError to simulate the job being killed at a patched step."""
    raise StoppedError
