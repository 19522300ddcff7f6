"""Reproducible stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from rostersift.operators.skew import get_hot_key_threshold, get_shuffle_partitions
from rostersift.workspace import materialize

# Each stratum's row hashes are distributed uniformly over 2**16 buckets.
_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``size(n)`` of each stratum's n rows without replacement, and add n as ``stratum_rows``.

    Every row, including each duplicate, gets its own content hash, and the lowest hashes are selected,
    so the sample is uniform and independent of row order. Bucket counts identify the hash buckets
    containing sampled rows, and only those buckets are ranked, each independently.
    """
    row_hash = xxhash64(lit(seed), "_copy", *df.columns, *map(isnull, df.columns))
    hashed = materialize(
        _number_duplicates(df).select(
            *df.columns,
            struct(*strata).alias("_stratum"),
            row_hash.alias("_ticket"),
            shiftright(row_hash, 64 - _BUCKET_BITS).alias("_bucket"),
        )
    )

    stratum_window = Window.partitionBy("_stratum")
    stratum_rows = F.sum("count").over(stratum_window)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    bucket_counts = hashed.groupBy("_stratum", "_bucket").count()
    quotas = bucket_counts.select(
        "_stratum",
        "_bucket",
        stratum_rows.alias("stratum_rows"),
        (size(stratum_rows) - bucket_offset).alias("_quota"),
    )

    rank = row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket", *df.columns)
    )
    ranked = hashed.join(
        materialize(quotas.where("_quota > 0")), ["_stratum", "_bucket"]
    ).withColumn("_place", rank)
    return ranked.where("_place <= _quota").select(*df.columns, "stratum_rows")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows from 1 as ``_copy``, splitting very large groups into chunks across tasks."""
    spark = df.sparkSession
    chunk_size = get_hot_key_threshold(spark)
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    extra_chunks = (
        row_counts.where(col("_copies") > chunk_size)
        .selectExpr(
            "*",
            f"explode(sequence({chunk_size + 1}L, _copies, {chunk_size}L)) AS _first",
        )
        .repartition(get_shuffle_partitions(spark), *df.columns, "_first")
    )
    chunks = row_counts.selectExpr("*", "1L AS _first").unionByName(extra_chunks)
    copy_numbers = sequence(
        "_first", least(col("_first") + (chunk_size - 1), col("_copies"))
    )
    return chunks.select(*df.columns, explode(copy_numbers).alias("_copy"))
