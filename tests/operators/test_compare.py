"""Tests for the table comparison operators."""

import math

import pytest

from rostersift.operators.compare import (
    diff_by_key,
    compute_distribution_drift,
    fingerprint,
    find_key_conflicts,
)
from tests.support import to_multiset, make_df

SCHEMA = "id int, a string, b string"


def test_diff_counts_duplicates_and_lists_changed_columns_only_for_unique_keys(spark):
    unchanged_rows = [(1, None, "x"), (2, "p", "x"), (2, "q", "x")]
    old_rows = [
        *unchanged_rows,
        (3, "gone", None),
        (4, None, "x"),
        (5, "p", "x"),
        (6, "x", None),
    ]
    new_rows = [
        *unchanged_rows,
        (7, "new", None),
        (4, "", "x"),
        (5, "p", "x"),
        (5, "p", "x"),
        (6, None, "x"),
    ]
    expected = [(3, "removed", None), (7, "added", None)]
    expected += [(4, "changed", "a"), (5, "changed", None), (6, "changed", "a,b")]
    assert to_multiset(
        diff_by_key(
            make_df(spark, old_rows, SCHEMA), make_df(spark, new_rows, SCHEMA), "id"
        )
    ) == to_multiset(expected)


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_positions(spark):
    rows = [(1, "x", None), (2, "y", "z")]
    original, *variants = (
        fingerprint(make_df(spark, table, SCHEMA))
        for table in (rows, rows[::-1], rows * 2, [(1, None, "x"), rows[1]])
    )
    assert [variant == original for variant in variants] == [True, False, False]


def test_drift_matches_smoothed_population_stability_index(spark):
    old_df = make_df(spark, [("kept", "s")] * 3 + [("lost", "s")], "a string, b string")
    new_df = make_df(spark, [("kept", "s"), (None, "s")], "a string, b string")
    proportions = [(4 / 7, 2 / 5), (2 / 7, 1 / 5), (1 / 7, 2 / 5)]
    psi = sum(
        (after - before) * math.log(after / before) for before, after in proportions
    )
    assert sorted(map(tuple, compute_distribution_drift(old_df, new_df).collect())) == [
        ("a", 3, 1, 1, pytest.approx(psi)),
        ("b", 1, 0, 0, pytest.approx(0)),
    ]


def test_null_conflicts_with_any_value(spark, any_size):
    rows = [(1, "x", None)] * 12 + [
        (2, "x", None),
        (2, "x", ""),
        (3, "x", "y"),
        (None, "p", "p"),
        (None, "q", "q"),
    ]
    assert to_multiset(
        find_key_conflicts(make_df(spark, rows, SCHEMA), "id")
    ) == to_multiset([(1, 12, 1, ""), (2, 2, 2, "b")])
