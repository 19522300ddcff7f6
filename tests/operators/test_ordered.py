"""Tests for running aggregates against a plain Python reference."""

import random

from pyspark.sql.functions import col, lit

from rostersift.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from rostersift.operators.skew import PARTS_PER_TASK, get_shuffle_partitions
from tests.support import to_multiset, make_df, get_largest_task_share


def test_running_aggregates_exclude_current_row(spark, any_size):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghijklmnopqrstuvwxyz")
    values = [None, *range(-5, 6)]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in range(200)]

    def build_expected_row(key, position, value):
        group = [(i, v) for k, i, v in rows if k == key and v is not None]
        preceding = [v for i, v in group if i < position]
        following = [v for i, v in group if i > position]
        return (
            key,
            position,
            value,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    value_col = col("value")
    result_df = with_running_aggregates(
        make_df(spark, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        total=sum_before(value_col),
        highest=max_before(value_col),
        lowest=min_after(value_col),
    )
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_single_hot_key_is_distributed_across_tasks(spark, many_tasks):
    numbered_df = with_running_aggregates(
        spark.range(5000).withColumn("key", lit(1)),
        ["key"],
        ["id"],
        n=sum_before(lit(1)),
    )
    assert numbered_df.where("id = coalesce(n, 0)").count() == 5000
    assert get_largest_task_share(numbered_df) < 1 / 4


def test_many_hot_keys_share_a_bounded_number_of_range_partitions(spark, as_if_large):
    df = spark.range(4000, numPartitions=1).withColumn("key", col("id") % 100)
    numbered_df = with_running_aggregates(df, ["key"], ["id"], n=sum_before(lit(1)))
    assert numbered_df.where("id DIV 100 = coalesce(n, 0)").count() == 4000
    assert len(numbered_df.inputFiles()) <= 1 + PARTS_PER_TASK * get_shuffle_partitions(
        spark
    )
