"""Tests for the edit-distance join, using brute-force pairwise comparison as the reference."""

import random
from functools import cache
from itertools import combinations, product

import pytest

from rostersift.operators.similarity import (
    select_best_suggestions,
    find_more_frequent_neighbours,
    edit_distance_join,
)
from tests.support import to_multiset, make_df

SCHEMA = "block int, text string"
JOIN_STRATEGIES = pytest.mark.parametrize(
    "cost", [1000, 0.3, 0], ids=["segments", "mixed", "deletions"]
)


@cache
def edits(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, edits(left[1:], right) + 1, edits(left, right[1:]) + 1
    )


def generate_texts(seed):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aab é\U0001f600", k=rng.randrange(8))) for _ in range(160)
    )
    return sorted({(rng.randrange(2), word) for word in words})


@JOIN_STRATEGIES
def test_self_join_returns_each_pair_once(spark, cost):
    rows = generate_texts(1)
    expected = [
        (left_block, left, right, edits(left, right))
        for (left_block, left), (right_block, right) in combinations(rows, 2)
        if left_block == right_block and edits(left, right) <= 2
    ]
    actual = edit_distance_join(
        make_df(spark, rows, SCHEMA), None, 2, ["block"], candidates_per_deletion=cost
    ).collect()
    assert to_multiset(
        (block, *sorted(pair), distance) for block, *pair, distance in actual
    ) == to_multiset(expected)


@JOIN_STRATEGIES
@pytest.mark.parametrize("max_edits", [1, 3])
def test_two_table_join_matches_brute_force(spark, cost, max_edits):
    inputs = generate_texts(2), generate_texts(3)
    expected = [
        (left_block, left, right, edits(left, right))
        for (left_block, left), (right_block, right) in product(*inputs)
        if left_block == right_block and 0 < edits(left, right) <= max_edits
    ]
    left_df, right_df = (make_df(spark, rows, SCHEMA) for rows in inputs)
    assert to_multiset(
        edit_distance_join(
            left_df, right_df, max_edits, ["block"], candidates_per_deletion=cost
        )
    ) == to_multiset(expected)


def test_suggests_most_frequent_neighbour_and_breaks_ties_lexicographically(spark):
    counts = [
        ("sales", 40),
        ("salts", 40),
        ("sale", 20),
        ("sal", 1),
        ("sages", 3),
        ("finance", 1),
        (None, 1),
    ]
    counts_df = make_df(spark, counts, "text string, row_count bigint")
    suggestions_df = select_best_suggestions(
        find_more_frequent_neighbours(counts_df, max_edits=2, min_ratio=20)
    )
    assert suggestions_df.collect() == [("sal", 1, "sales", 40, 2)]
