"""Deduplication, row filtering and schema enforcement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    isnull,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rostersift.functions.dates import sorts_after
from rostersift.operators.skew import PARTS, find_hot_keys

_ORIGIN_COLUMN = "_origin"


def dedupe_by_key(
    rows: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key, including null keys, ordered by the other columns ascending with nulls last.

    The result is independent of row order and partitioning. Partial aggregation reduces hot keys
    before the shuffle. If ``count_as`` is set, add a column of that name with each key's row count.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    sort_key = struct(
        *(part for name in value_columns for part in (isnull(name), name))
    )
    deduplicated = rows.groupBy(*keys).agg(
        F.min(sort_key).alias("_row"), count("*").alias("_count")
    )
    row = col("_row")
    columns = [name if name in keys else row[name].alias(name) for name in rows.columns]
    return deduplicated.select(
        *columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def mark_duplicates(
    rows: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for every row `dedupe_by_key` would drop.

    Rows with a hot key are ranked within each input partition first; only the top rows are then ranked globally.
    """
    sort_order = [asc_nulls_last(name) for name in rows.columns]

    def is_duplicate(*extra_keys: Column) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*keys, *extra_keys).orderBy(*sort_order)
            )
            > 1
        )

    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.withColumn(flag_column, is_duplicate())
    tagged = hot_keys.tag(rows, keys)
    non_hot_rows = tagged.where(isnull(PARTS)).withColumn(flag_column, is_duplicate())

    partition_id = col(_ORIGIN_COLUMN)
    is_local_duplicate = col(flag_column)
    locally_flagged = (
        tagged.where(isnotnull(PARTS))
        .withColumn(_ORIGIN_COLUMN, spark_partition_id())
        .withColumn(flag_column, is_duplicate(partition_id))
    )
    # Top rows get a null subkey so they are ranked together; local duplicates stay split by input partition.
    globally_flagged = locally_flagged.withColumn(
        flag_column,
        is_duplicate(when(is_local_duplicate, partition_id)) | is_local_duplicate,
    )
    return non_hot_rows.unionByName(globally_flagged.drop(_ORIGIN_COLUMN)).drop(PARTS)


def drop_future_dates(rows: DataFrame, column: str, as_of: date) -> DataFrame:
    """Drop rows whose raw date string sorts lexicographically after ``as_of``. Nulls are kept."""
    return rows.where(~sorts_after(col(column), as_of))


def require_fields(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Blank strings are kept."""
    return rows.dropna(subset=list(columns))


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Values that cannot be cast become null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    columns = [
        (
            field.name
            if source_types.get(field.name) == field.dataType
            else col(field.name).try_cast(field.dataType)
        )
        for field in schema
    ]
    return rows.select(*columns)
