"""Compare two versions of a table, or rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from rostersift.functions.conditions import first_matching_label, matching_labels
from rostersift.operators.profile import column_names, unpivot_columns
from rostersift.operators.skew import skew_join


def _count_rows_per_side(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in each table, as ``old_rows`` and ``new_rows``."""
    combined = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    return combined.groupBy(*old_df.columns).agg(
        count_if(~col("_new")).alias("old_rows"), count_if("_new").alias("new_rows")
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows or duplicate counts differ, with the ``change`` type: added, removed or changed.

    For keys with one row on each side, ``changed_fields`` lists the columns that differ. Unchanged
    rows are matched in the first shuffle, so only their keys are included in the second.
    """
    fields = [name for name in old_df.columns if name != key]
    old_count = col("old_rows")
    new_count = col("new_rows")
    row_struct = struct(*fields)
    key_summary = (
        _count_rows_per_side(old_df, new_df)
        .select(
            key,
            old_count,
            new_count,
            when(old_count > new_count, row_struct).alias("lost"),
            when(new_count > old_count, row_struct).alias("gained"),
        )
        .groupBy(key)
        .agg(
            *(F.sum(name).alias(name) for name in ("old_rows", "new_rows")),
            *(F.max(name).alias(name) for name in ("lost", "gained")),
        )
    )
    removed, added = col("lost"), col("gained")
    changed_fields = concat_ws(
        ",",
        *matching_labels(
            {name: ~removed[name].eqNullSafe(added[name]) for name in fields}
        ),
    )
    return key_summary.where(removed.isNotNull() | added.isNotNull()).select(
        key,
        first_matching_label(
            {"added": old_count == 0, "removed": new_count == 0, "changed": lit(True)}
        ).alias("change"),
        when((old_count == 1) & (new_count == 1), changed_fields).alias(
            "changed_fields"
        ),
    )


def fingerprint(df: DataFrame) -> Row:
    """Return the row count and a sum of 64-bit row hashes, for order-independent comparison without a shuffle."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ).first()


def compute_distribution_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each column's total, added and removed category counts and population stability index ``psi``.

    Add-one smoothing is applied to both sides so that no category has zero frequency. With smoothed
    counts a and b and totals A and B, the index is ``sum(b * ln(b/a)) / B - sum(a * ln(b/a)) / A``,
    which can be computed in one aggregation without joining the totals back.
    """
    category_counts = _count_rows_per_side(
        unpivot_columns(old_df), unpivot_columns(new_df)
    )
    old_smoothed = col("old_rows") + 1
    new_smoothed = col("new_rows") + 1
    log_ratio = log(new_smoothed / old_smoothed)
    psi = F.sum(new_smoothed * log_ratio) / F.sum(new_smoothed) - F.sum(
        old_smoothed * log_ratio
    ) / F.sum(old_smoothed)
    return (
        category_counts.unionByName(column_names(old_df), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("old_rows").alias("categories"),
            count_if(col("old_rows") == 0).alias("new_categories"),
            count_if(col("new_rows") == 0).alias("lost_categories"),
            greatest(psi, lit(0.0)).alias("psi"),
        )
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_count``, distinct ``versions`` and ``differing_fields`` for each duplicate non-null key."""
    fields = [name for name in df.columns if name != key]
    duplicate_keys = (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .count()
        .where("count > 1")
        .select(key)
    )
    versions = (
        skew_join(df, duplicate_keys, [key], "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    conflict_conditions = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in fields
    }
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        concat_ws(",", *matching_labels(conflict_conditions)).alias("differing_fields"),
    )
