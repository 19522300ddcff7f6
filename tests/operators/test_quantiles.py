"""Tests for exact percentiles against a sort-based reference."""

import math
import random
from decimal import Decimal

import pytest

from rostersift.operators.quantiles import nearest_rank_percentiles
from tests.support import to_multiset, make_df

PERCENTS = {"least": 1, "quarter": 25, "half": 50, "most": 100}


def compute_expected_percentiles(values):
    return [
        sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for percent in PERCENTS.values()
    ]


@pytest.mark.parametrize("bucket_width", [1, 1000, 10**9])
def test_percentiles_are_independent_of_bucket_width(spark, bucket_width):
    rng = random.Random(3)
    groups = {
        "spread": [Decimal(rng.randrange(-(10**6), 10**7)) / 100 for _ in range(301)],
        "tied": [Decimal(1000)] * 50 + [Decimal("999.99")] * 50,
        None: [Decimal(7)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("tied", None),
        ("unpaid", None),
    ]
    expected = [
        (key, len(values), *compute_expected_percentiles(values))
        for key, values in groups.items()
    ]
    df = make_df(spark, rows, "key string, pay decimal(10,2)")
    assert to_multiset(
        nearest_rank_percentiles(df, ["key"], "pay", PERCENTS, bucket_width)
    ) == to_multiset(expected)
