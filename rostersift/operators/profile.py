"""Exact column profiling statistics, each computed in a single scan of the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from rostersift.functions.conditions import conditional_counts, matching_labels
from rostersift.functions.numbers import percentage
from rostersift.functions.text import is_blank, text_pattern
from rostersift.operators.summaries import with_shares


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one ``(column_name, value)`` row per cell, including nulls. Columns must share a common type."""
    return df.unpivot([], df.columns, "column_name", "value")


def column_names(df: DataFrame) -> DataFrame:
    """Return one ``column_name`` row per column, so reports can list the columns even when the table is empty."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )


def missing_conditions(schema: StructType) -> dict[str, Column]:
    """Build a missing-value predicate per column, matching nulls and strings that are empty or only spaces."""
    return {
        field.name: (
            is_blank(col(field.name))
            if isinstance(field.dataType, StringType)
            else isnull(field.name)
        )
        for field in schema
    }


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the ``missing`` count and its ``pct`` of ``total_rows`` for each column with missing values."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *conditional_counts(missing_conditions(df.schema)),
    )
    missing_counts = counts.unpivot(
        "total_rows", df.columns, "column_name", "missing"
    ).where("missing > 0")
    missing_pct = percentage(col("missing"), col("total_rows"))
    return missing_counts.select(
        "column_name", "missing", "total_rows", missing_pct.alias("pct")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each text column's null count, distinct count, length range and mode (smallest value on ties)."""
    value_counts = unpivot_columns(df).groupBy("column_name", "value").count()
    placeholder_rows = column_names(df).selectExpr(
        "column_name", "NULL AS value", "0 AS count"
    )
    value, count = col("value"), col("count")
    mode = F.min(when(value.isNotNull(), struct((-count).alias("rank"), value)))
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            coalesce(-mode["rank"], lit(0)).alias("top_rows"),
        )
    )


def count_value_patterns(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and smallest ``example`` per text column and value pattern, ignoring nulls."""
    values = unpivot_columns(df).where("value IS NOT NULL")
    return values.groupBy(
        "column_name", text_pattern(col("value")).alias("pattern")
    ).agg(F.count("*").alias("row_count"), F.min("value").alias("example"))


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Return each combination of missing columns, comma-separated, with its ``row_count`` and ``pct``.

    Complete rows are reported under the empty string. For n columns there are at most 2**n combinations.
    """
    missing_fields = concat_ws(
        ",", *matching_labels(missing_conditions(df.schema))
    ).alias("missing_fields")
    return with_shares(
        df.groupBy(missing_fields).agg(F.count("*").alias("row_count")), "row_count"
    )
