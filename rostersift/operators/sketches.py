"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rostersift.functions.numbers import integer_divide
from rostersift.operators.profile import unpivot_columns

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Sketches are merged in this many shards first, so that no task receives one from every input partition.
_NUM_SHARDS = 256


def _shard_id() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_SHARDS))


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support all data types and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_rows`` count and a ``distinct_estimate`` capped at that count."""
    aggregates = [
        struct(
            count(name).alias("rows"), _distinct_sketch(col(name)).alias("sketch")
        ).alias(name)
        for name in df.columns
    ]
    sharded = (
        df.withColumn("_shard", _shard_id())
        .groupBy("_shard")
        .agg(*aggregates)
        .drop("_shard")
    )
    # Union with an aggregate over zero rows so that every column is reported even when the input is empty.
    shards = unpivot_columns(sharded.unionByName(df.limit(0).agg(*aggregates)))
    non_null_rows = F.sum("value.rows")
    return shards.groupBy("column_name").agg(
        non_null_rows.alias("non_null_rows"),
        least(hll_sketch_estimate(hll_union_agg("value.sketch")), non_null_rows).alias(
            "distinct_estimate"
        ),
    )


def approx_trailing_distinct(
    df: DataFrame, keys: Sequence[str], day: str, column: str, window_days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and rolling (``trailing``) distinct counts for each key and day in the input."""
    daily_sketches = df.groupBy(*keys, day).agg(
        _distinct_sketch(col(column)).alias("sketch")
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    estimates = exploded.groupBy(*keys, date_add(day, "age").alias(day)).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("on_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing"),
    )
    return estimates.where(col("on_day").isNotNull()).withColumn(
        "trailing", greatest("trailing", "on_day")
    )


def approx_percentiles(
    df: DataFrame, percentiles: Sequence[int], rank_error: float = 0.002
) -> DataFrame:
    """Estimate percentiles per numeric column. Each ``estimate`` is one of its ``value_count`` non-null values.

    Each shard is summarized by evenly spaced quantiles of equal weight, and only those quantiles
    are sorted. The sketch and the quantile spacing each account for half of ``rank_error``.
    """
    num_quantiles = math.ceil(2 / rank_error)
    probabilities = expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(1, num_quantiles + 1))})"
    )
    shards = (
        unpivot_columns(df)
        .where("value IS NOT NULL")
        .withColumn("_shard", _shard_id())
        .groupBy("column_name", "_shard")
        .agg(
            count("*").alias("weight"),
            percentile_approx("value", probabilities, num_quantiles).alias("points"),
        )
    )
    window = Window.partitionBy("column_name")
    weight_sums = {
        "reached": F.sum("weight").over(window.orderBy("point")),
        "total": F.sum("weight").over(window),
    }
    return (
        shards.select("column_name", "weight", explode("points").alias("point"))
        .withColumns(weight_sums)
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where("reached / total >= percentile / 100")
        .groupBy("column_name", "percentile")
        .agg(
            integer_divide(F.max("total"), num_quantiles).alias("value_count"),
            F.min("point").alias("estimate"),
        )
    )


def frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find each string column's non-null values that occur in at least ``min_share`` of the rows.

    ``row_estimate`` never undercounts, and overcounts by at most ``0.35 * min_share`` of the total
    row count, so values just below the threshold may also be returned.
    """
    max_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    shards = (
        unpivot_columns(df)
        .withColumn("_shard", _shard_id())
        .groupBy("column_name", "_shard")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        )
    )
    merged = shards.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_values = merged.selectExpr(
        "column_name",
        "rows",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, row_estimate)",
    )
    return top_values.where(
        col("value").isNotNull() & (col("row_estimate") / col("rows") >= min_share)
    ).drop("rows")
