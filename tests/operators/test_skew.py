"""Tests that hot keys are detected and salted without changing join results."""

import pytest
from pyspark.sql.functions import col, isnotnull, xxhash64

from rostersift.operators import skew
from rostersift.operators.skew import (
    PARTS,
    anti_join_wide_rows,
    many_to_many_join,
    find_hot_keys,
    fits_broadcast,
    prefilter,
    skew_join,
)
from rostersift.workspace import materialize
from tests.support import (
    to_multiset,
    make_df,
    get_largest_task_share,
    get_physical_plan,
    session_settings,
)

LEFT_ROWS = [
    (1 if n % 3 == 0 else None if n % 7 == 0 else n % 40, n) for n in range(120)
]


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def test_sampling_detects_only_the_hot_key(spark):
    df = make_skewed_df(spark, 300_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.tag(df, ["key"]).where(isnotnull(PARTS)).select(
        "key"
    ).distinct().collect() == [(0,)]
    assert not find_hot_keys(df, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, any_size, how):
    left_df = make_df(spark, LEFT_ROWS, "key bigint, n int")
    right_df = make_df(
        spark,
        [(1, "hot"), (2, "a"), (2, "b"), (None, "null"), (99, "unused")],
        "key int, label string",
    )
    assert to_multiset(skew_join(left_df, right_df, ["key"], how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_many_to_many_join_matches_regular_join(spark, any_size):
    left_df = make_df(spark, LEFT_ROWS, "key bigint, n int")
    right_df = make_df(spark, LEFT_ROWS[:30], "key bigint, m int")
    assert to_multiset(many_to_many_join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_skew_join_distributes_hot_key_across_tasks(spark, many_tasks):
    left_df = make_skewed_df(spark, 6000)
    right_df = left_df.groupBy("key").count()
    assert get_largest_task_share(left_df.join(right_df, "key")) > 1 / 3
    assert get_largest_task_share(skew_join(left_df, right_df, ["key"])) < 1 / 6


def test_broadcasts_only_tables_within_size_threshold(spark):
    small_df, large_df = (
        materialize(spark.range(num_rows).select(xxhash64("id").alias("key")))
        for num_rows in (10, 100_000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert fits_broadcast(small_df)
        assert "Broadcast" in get_physical_plan(skew_join(large_df, small_df, ["key"]))
        assert "Broadcast" not in get_physical_plan(
            skew_join(large_df, large_df, ["key"])
        )


@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_NUMBER_PAIRS, 1000])
def test_splits_all_hot_keys_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_NUMBER_PAIRS", broadcast_limit)
    df = spark.range(15_000).withColumn("key", col("id") % 1500)
    tagged_df = find_hot_keys(df, ["key"]).tag(df, ["key"])
    assert tagged_df.where(col(PARTS) > 1).count() == 15_000
    assert ("Broadcast" in get_physical_plan(tagged_df)) == (broadcast_limit >= 1500)


def test_prefilter_has_few_false_positives_and_anti_join_is_exact(spark, any_size):
    df = spark.range(50_000).selectExpr("'x' AS note", "nullif(id, 1) AS key")
    keys_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS key")
    prefiltered_df = prefilter(df, keys_df, ["key"])
    unmatched_df = anti_join_wide_rows(df, keys_df, ["key"])
    assert prefiltered_df.columns == unmatched_df.columns == df.columns
    assert (
        prefiltered_df.where("key % 10 = 0").count()
        == 5000
        <= prefiltered_df.count()
        < 5050
    )
    assert (unmatched_df.count(), unmatched_df.where("key % 10 = 0").count()) == (
        45_000,
        0,
    )


def test_anti_join_scans_once_when_excluded_keys_would_saturate_bitmap(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "SATURATING_KEY_BYTES", 0)
    df = materialize(make_df(spark, LEFT_ROWS, "key bigint, n int").select("n", "key"))
    unmatched_df = anti_join_wide_rows(
        df, make_df(spark, [(1,), (2,), (None,)], "key int"), ["key"]
    )
    assert get_physical_plan(unmatched_df).count("FileScan parquet [n") == 1
    assert to_multiset(unmatched_df) == to_multiset(
        (n, key) for key, n in LEFT_ROWS if key not in (1, 2)
    )
