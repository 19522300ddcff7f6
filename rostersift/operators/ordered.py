"""Skew-tolerant running aggregates over the preceding or following rows of a group.

A window function processes each group in a single task, so a plain window is used only for non-skewed groups.
Hot keys are range-partitioned, and each range is combined with a one-row summary of the ranges before or after it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    spark_partition_id,
    struct,
)

from rostersift.operators.skew import (
    PARTS,
    PARTS_PER_TASK,
    HotKeys,
    find_hot_keys,
    get_shuffle_partitions,
)
from rostersift.workspace import materialize

_RANGE_COLUMN = "_range"
_POSITION_COLUMN = "_place"
_CARRY_COLUMN = "_carried"


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value`` that excludes the current row, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows; null for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def sum_after(value: Column) -> RunningAggregate:
    """Build a running sum over following rows; null for the last row."""
    return sum_before(value)._replace(looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows. Acts as ``lag`` for a struct starting with the sort columns."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows. Acts as ``lead`` for the sort column."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must uniquely identify rows within a group. Pass ``hot`` if the hot keys are already known.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return _aggregate_over_window(rows, keys, order_by, columns)
    rows = materialize(hot.tag(rows, keys))
    non_skewed_df = _aggregate_over_window(
        rows.where(isnull(PARTS)).drop(PARTS), keys, order_by, columns
    )
    range_count = min(
        hot.total_parts, PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    skewed_df = (
        rows.where(isnotnull(PARTS))
        .drop(PARTS)
        .repartitionByRange(range_count, *keys, *order_by)
    )
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitioning.
    ranges = materialize(skewed_df.withColumn(_RANGE_COLUMN, spark_partition_id()))
    return non_skewed_df.unionByName(
        _aggregate_by_range(ranges, keys, order_by, columns)
    )


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(spec: RunningAggregate) -> Column:
        # Reverse the sort to look ahead: Spark takes linear time for growing frames but quadratic for shrinking ones.
        direction = desc if spec.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return spec.aggregate(spec.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return rows.withColumns(
        {name: build_window_expr(spec) for name, spec in columns.items()}
    )


def _aggregate_by_range(
    ranges: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates within each range, then merge in the carry-over from the group's other ranges."""
    range_key = struct(*keys, _RANGE_COLUMN)

    range_totals = ranges.groupBy(*keys, _RANGE_COLUMN).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    carry_specs = {
        name: spec._replace(value=col(name)) for name, spec in columns.items()
    }
    carry_df = _aggregate_over_window(
        range_totals, keys, [_RANGE_COLUMN], carry_specs
    ).select(range_key.alias(_POSITION_COLUMN), struct(*columns).alias(_CARRY_COLUMN))

    # The window is partitioned by the join key, so both operations share one shuffle.
    partial_df = _aggregate_over_window(
        ranges.withColumn(_POSITION_COLUMN, range_key),
        [_POSITION_COLUMN],
        order_by,
        columns,
    )
    merge_exprs = {
        name: spec.combine(col(name), col(_CARRY_COLUMN)[name])
        for name, spec in columns.items()
    }
    return (
        partial_df.join(carry_df, _POSITION_COLUMN)
        .withColumns(merge_exprs)
        .drop(_RANGE_COLUMN, _POSITION_COLUMN, _CARRY_COLUMN)
    )
