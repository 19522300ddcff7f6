"""Tests that stratified samples are exactly sized, unbiased and reproducible."""

from collections import Counter

from pyspark.sql.functions import lit

from rostersift.operators.sampling import stratified_sample
from tests.support import to_multiset, make_df

SCHEMA = "stratum string, n int"
ROWS = (
    [("large", n) for n in range(300)]
    + [(None, n) for n in range(40)]
    + [("copies", 0)] * 50
    + [("small", 1)] * 3
)


def collect_sample(spark, rows, size, seed=0):
    return stratified_sample(
        make_df(spark, rows, SCHEMA), ["stratum"], lambda _: lit(size), seed
    ).collect()


def test_samples_quota_per_stratum_without_replacement(spark, any_size):
    sampled_rows = collect_sample(spark, ROWS, 20)
    sample_sizes = Counter((row.stratum, row.stratum_rows) for row in sampled_rows)
    assert sample_sizes == {
        ("large", 300): 20,
        (None, 40): 20,
        ("copies", 50): 20,
        ("small", 3): 3,
    }
    assert to_multiset(row[:2] for row in sampled_rows) <= to_multiset(ROWS)


def test_sample_depends_on_seed_but_not_row_order(spark):
    assert (
        to_multiset(collect_sample(spark, ROWS[::-1], 20))
        == to_multiset(collect_sample(spark, ROWS, 20))
        != to_multiset(collect_sample(spark, ROWS, 20, seed=1))
    )


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    rows = [("all", -1)] * 2000 + [("all", n) for n in range(4000)]
    bucket_counts = Counter(row.n // 2000 for row in collect_sample(spark, rows, 900))
    assert all(250 <= bucket_counts[bucket] <= 350 for bucket in (-1, 0, 1))
