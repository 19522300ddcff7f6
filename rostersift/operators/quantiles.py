"""Exact percentiles of numeric columns, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, struct, when

from rostersift.functions.numbers import ceiling_percent


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 1000,
) -> DataFrame:
    """Compute each named percentile per group as the value at rank ``ceil(p * n / 100)``.

    n is the number of non-null values and is returned as ``value_count``. A histogram locates the
    bucket containing each rank, so only that bucket's distinct values are sorted. For ``decimal(10,2)``
    at the default width, no window partition exceeds 200,000 rows, regardless of group size.
    Null keys are grouped like any other key.
    """
    group_key = struct(*keys) if keys else lit(0)
    value_counts = (
        df.where(col(column).isNotNull())
        .groupBy(group_key.alias("group"), col(column).alias("value"))
        .agg(count("*").alias("repeats"))
        .withColumn("bucket", floor(col("value") / bucket_width))
    )

    group_window = Window.partitionBy("group")
    bucket_counts = value_counts.groupBy("group", "bucket").agg(
        F.sum("repeats").alias("size")
    )
    bucket_offsets = bucket_counts.withColumns(
        {
            "value_count": F.sum("size").over(group_window),
            "before": F.sum("size").over(group_window.orderBy("bucket")) - col("size"),
        }
    )
    target_buckets = (
        bucket_offsets.withColumn(
            "percent", explode(lit(sorted(set(percentiles.values()))))
        )
        .withColumn(
            "rank", ceiling_percent(col("value_count"), col("percent")) - col("before")
        )
        .where("rank BETWEEN 1 AND size")
    )

    running_count = F.sum("repeats").over(
        Window.partitionBy("group", "percent").orderBy("value")
    )
    candidates = (
        value_counts.join(target_buckets, ["group", "bucket"])
        .withColumn("reached", running_count)
        .where("reached >= rank")
    )
    result = candidates.groupBy("group", "value_count").agg(
        *(
            F.min(when(col("percent") == percent, col("value"))).alias(name)
            for name, percent in percentiles.items()
        )
    )
    return result.select(
        *(col("group")[key].alias(key) for key in keys), "value_count", *percentiles
    )
