"""Tests that sketches stay within their error bounds when merged across unevenly sized partitions."""

import pytest

from rostersift.operators.sketches import (
    approx_distinct_counts,
    approx_percentiles,
    frequent_values,
)

ROW_COUNT = 300_000


@pytest.fixture
def numbers(spark):
    return spark.range(0, 1000, numPartitions=12).union(
        spark.range(1000, ROW_COUNT, numPartitions=5)
    )


def test_percentiles_of_sorted_input(numbers):
    percentiles = [1, 50, 99, 100]
    expected = [
        (
            "id",
            percentile,
            ROW_COUNT,
            pytest.approx(ROW_COUNT * percentile / 100, abs=ROW_COUNT * 0.002),
        )
        for percentile in percentiles
    ]
    assert sorted(approx_percentiles(numbers, percentiles).collect()) == expected


def test_distinct_counts_include_empty_string_and_exclude_null(numbers):
    df = numbers.selectExpr(
        "string(id % 100000) AS many", "'' AS one", "string(NULL) AS zero"
    )
    expected = [
        ("many", ROW_COUNT, pytest.approx(100_000, rel=0.03)),
        ("one", ROW_COUNT, 1),
        ("zero", 0, 0),
    ]
    assert sorted(approx_distinct_counts(df).collect()) == expected


def test_frequent_values_detects_value_exactly_at_min_share(numbers):
    value_expr = "CASE WHEN id % 1000 = 0 THEN 'common' WHEN id % 2500 = 1 THEN 'rare' WHEN id % 7 > 0 THEN string(id) END"
    [row] = frequent_values(
        numbers.selectExpr(f"{value_expr} AS text"), min_share=0.001
    ).collect()
    assert row.value == "common"
    assert 300 <= row.row_estimate <= 300 * 1.35
