"""Hot key detection and join strategies for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from rostersift.workspace import materialize_with_metrics, release_intermediates

HOT_KEY_SETTING = "spark.rostersift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
SIGHTINGS_AT_LIMIT = 400
# Salt buckets are hash-partitioned, so many small buckets balance across tasks better than a few large ones.
PARTS_PER_TASK = 4
# Row limit for broadcasting a table of two numeric columns: 16 MB of data, about 80 MB as a hash table.
BROADCAST_NUMBER_PAIRS = 2**20
# Total size of IDs that saturates the `split_by_keys` bitmap: four keys per bit, setting 98% of the bits.
SATURATING_KEY_BYTES = 2 * 2**30

PARTS = "_parts"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Lookup table of hot key hashes and their salt bucket counts. Falsy if there are no hot keys."""

    table: DataFrame | None = None
    count: int = 0
    total_parts: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def tag(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the `PARTS` column: the salt bucket count for hot keys, and null otherwise.

        A hash collision only causes a key to be salted unnecessarily. If there are too many hot keys to
        broadcast, this falls back to a regular join and relies on adaptive query execution (AQE) to handle skew.
        """
        lookup = (
            broadcast(self.table)
            if self.count <= BROADCAST_NUMBER_PAIRS
            else self.table
        )
        return (
            rows.withColumn("_hash", xxhash64(*keys))
            .join(lookup, "_hash", "left")
            .drop("_hash")
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HotKeys:
    """Find all keys, including null, whose estimated row count exceeds ``limit``.

    Counts are estimated from a sample of key hashes, so very little data is shuffled. The estimate
    only selects a key's execution path: both paths process every row and give the same result.
    """
    limit = limit or get_hot_key_threshold(rows.sparkSession)
    sample_threshold = min(limit, SIGHTINGS_AT_LIMIT)
    sampled_hashes = rows.select(xxhash64(*keys).alias("_hash")).sample(
        sample_threshold / limit, seed=0
    )
    return _build_hot_keys(sampled_hashes.groupBy("_hash").count(), sample_threshold)


def find_hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Like `find_hot_keys`, but use a precomputed row ``count`` per key."""
    return _build_hot_keys(
        counts.select(xxhash64(*keys).alias("_hash"), "count"),
        get_hot_key_threshold(counts.sparkSession),
    )


def _build_hot_keys(counts: DataFrame, limit: int) -> HotKeys:
    num_tasks = least(
        ceil(col("count") / limit), lit(get_shuffle_partitions(counts.sparkSession))
    )
    hot = counts.where(col("count") > limit).select(
        "_hash", (PARTS_PER_TASK * num_tasks).cast("int").alias(PARTS)
    )
    table, metrics = materialize_with_metrics(
        hot, keys=F.count("*"), parts=F.sum(PARTS)
    )
    if not metrics["keys"]:
        release_intermediates(table)
        return HotKeys()
    return HotKeys(table, metrics["keys"], metrics["parts"])


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup``, without shuffling them.

    The lookup keys are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter). It excludes
    most non-matching rows for up to tens of millions of keys; beyond that, false positives keep increasing.
    """

    def hash_to_bit_position(keys: Sequence[Column | str]) -> dict[str, Column]:
        key_hash = xxhash64(*keys)
        bit_mask = call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, 58).cast("int"),
        )
        return {"_word": pmod(key_hash, lit(BROADCAST_NUMBER_PAIRS)), "_bit": bit_mask}

    cast_keys = [
        col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in on
    ]
    bitmap = (
        lookup.withColumns(hash_to_bit_position(cast_keys))
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    joined = rows.withColumns(hash_to_bit_position(on)).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = expr("coalesce(_bits & _bit, 0) <> 0")
    return tuple(
        joined.where(condition).drop("_word", "_bit", "_bits")
        for condition in (is_set, ~is_set)
    )


def prefilter(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``rows`` before a join with ``lookup``, without shuffling them. Some unmatched rows may remain."""
    keys = lookup.select(*on)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), list(on), "left_semi").to(rows.schema)
    return split_by_keys(rows, keys, on)[0]


def anti_join_wide_rows(
    rows: DataFrame, exclusions: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join wide rows when few are expected to match, shuffling only the possible matches.

    If the excluded keys would saturate the bitmap, shuffle all rows instead to avoid a second scan.
    """
    keys = exclusions.select(*on)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), list(on), "left_anti").to(rows.schema)
    if _estimate_size_bytes(keys) > SATURATING_KEY_BYTES:
        return skew_join(rows, keys, on, "left_anti").to(rows.schema)
    candidates, unmatched = split_by_keys(rows, keys, on)
    return unmatched.unionByName(skew_join(candidates, keys, on, "left_anti"))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed ``left`` to ``right``, which has few rows per key.

    A small right side is broadcast. Otherwise hot keys are salted, which unlike Spark's adaptive
    skew join also works when a side is an aggregate. ``how`` is inner, left, left_semi or left_anti.
    Pass ``hot`` if the hot keys are already known to avoid an extra scan of the left keys.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on), how)
    hot = find_hot_keys(left, on) if hot is None else hot
    return _salted_join(left, right, on, how, hot, spark_partition_id())


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join on keys that can repeat on both sides, causing the output to fan out.

    Keys are salted at a much lower threshold than in `skew_join`, and by row hash, because even a
    single input partition can produce too many output rows for one task.
    """
    hot = find_hot_keys(
        left, on, limit=math.isqrt(get_hot_key_threshold(left.sparkSession))
    )
    if not hot:
        return left.join(right, list(on))
    repartitioned = left.repartition(
        get_shuffle_partitions(left.sparkSession), *left.columns
    )
    return _salted_join(repartitioned, right, on, "inner", hot, xxhash64(*left.columns))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys,
    spread: Column,
) -> DataFrame:
    """Join by salting hot keys on the left and replicating the matching right rows for each salt value.

    ``spread`` must be deterministic so that a retried task assigns each row the same salt.
    """
    if not hot:
        return left.join(right, list(on), how)
    num_salts = coalesce(PARTS, lit(1))
    salted_left = hot.tag(left, on).withColumn(
        _SALT, pmod(spread, num_salts).cast("int")
    )
    cast_right = right.withColumns(
        {key: col(key).cast(left.schema.toNullable()[key].dataType) for key in on}
    )
    replicated_right = hot.tag(cast_right, on).withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*on, _SALT], how).drop(_SALT, PARTS)
