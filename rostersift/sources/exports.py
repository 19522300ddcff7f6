"""Exports for downstream systems: lossless CSV files, and Parquet datasets that can be read by partition.

Consumers read ``<path>/current``, which contains only the latest export. A new export is staged under
``_drafts`` and published by a rename. The previous export is archived under ``_earlier``, which is ignored
by readers that skip hidden directories, and is retained until its owner deletes it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    regexp_replace,
    spark_partition_id,
    substring,
)
from pyspark.sql.types import StringType, StructField, StructType

from rostersift.sources.files import Folder, escape_glob

_CURRENT = "current"
_DRAFTS = "_drafts"
_EARLIER = "_earlier"
_SCHEMA_FILE = "_schema.json"
_CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
_SALT_BUCKETS_PER_PARTITION = 8


class Export:
    """A Parquet export published at a stable path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self) -> str:
        """Return the path that consumers read, which is stable across runs."""
        return f"{self.path}/{_CURRENT}"

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory hidden from readers and return its path."""
        staging_path = f"{self.path}/{_DRAFTS}/{_generate_unique_name()}"
        self._writer(df).save(staging_path)
        Folder(self.spark, staging_path).create(
            _SCHEMA_FILE, df.schema.toNullable().json()
        )
        return staging_path

    def publish(self, staging_path: str) -> None:
        """Promote a staged export to current. A failure midway can leave no current export, but never a mixed one."""
        folder = Folder(self.spark, self.path)
        if folder.exists(_CURRENT):
            if not folder.exists(f"{_CURRENT}/{_SCHEMA_FILE}"):
                raise FileExistsError(f"{self.location()} exists and is not an export.")
            folder.move(_CURRENT, f"{_EARLIER}/{_generate_unique_name()}")
        folder.move(staging_path.removeprefix(f"{self.path}/"), _CURRENT)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire export with ``df``."""
        self.publish(self.stage(df))

    def read(self, staging_path: str | None = None) -> DataFrame:
        """Read the current export, or the staged export at ``staging_path`` if given."""
        df, export_columns = self._scan(staging_path or self.location())
        return df.select(*export_columns)

    def _scan(self, folder: str) -> tuple[DataFrame, list[str]]:
        """Return the data in ``folder``, including any partition columns, and the exported column names."""
        schema = StructType.fromJson(
            json.loads(Folder(self.spark, folder).read(_SCHEMA_FILE))
        )
        return self._reader(schema).load(escape_glob(folder)), schema.names

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(schema)


class CsvExport(Export):
    """A UTF-8 CSV export with headers that round-trips losslessly, except that empty strings become null."""

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 500_000):
        """Limit each file to ``rows_per_file`` rows, since multiline CSV files are not splittable on read."""
        super().__init__(spark, path)
        self.rows_per_file = rows_per_file

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **_CSV_DIALECT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue="",
            maxRecordsPerFile=self.rows_per_file,
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format("csv")
            .schema(schema)
            .options(**_CSV_DIALECT, multiLine=True, lineSep="\n")
        )


class PartitionedExport(Export):
    """A Parquet export partitioned by one or more string columns.

    Partition directory names combine a readable prefix with a hash of the value; the original value is stored
    in the data files. This keeps null, empty, very long and differently cased values distinct on any file system.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str]):
        super().__init__(spark, path)
        self.folder_columns = {col_name: f"by_{col_name}" for col_name in by}

    def read_slice(self, **partition_values: str | None) -> DataFrame:
        """Return the rows matching ``partition_values``, using partition pruning to skip other directories."""
        df, export_columns = self._scan(self.location())
        for col_name, value in partition_values.items():
            filter_value = lit(value).cast("string")
            partition_filter = col(
                self.folder_columns[col_name]
            ) == _build_partition_name(filter_value)
            df = df.where(partition_filter & col(col_name).eqNullSafe(filter_value))
        return df.select(*export_columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = list(self.folder_columns.values())
        keyed_df = df.withColumns(
            {
                partition_col: _build_partition_name(col(col_name))
                for col_name, partition_col in self.folder_columns.items()
            }
        )
        # Salt each output partition into a few buckets; rebalancing splits any that are still too large for one task.
        salted_df = keyed_df.withColumn(
            "_lane", spark_partition_id() % _SALT_BUCKETS_PER_PARTITION
        )
        return (
            salted_df.hint("rebalance", *partition_cols, "_lane")
            .drop("_lane")
            .write.format("parquet")
            .partitionBy(*partition_cols)
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        partition_fields = [
            StructField(col_name, StringType())
            for col_name in self.folder_columns.values()
        ]
        return self.spark.read.format("parquet").schema(
            StructType([*schema, *partition_fields])
        )


def _generate_unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"


def _build_partition_name(value: Column) -> Column:
    prefix = substring(regexp_replace(value, "[^A-Za-z0-9]+", "-"), 1, 40)
    return coalesce(concat(prefix, lit("-"), substring(md5(value), 1, 8)), lit("null"))
