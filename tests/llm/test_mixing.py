"""Tests for budgets against hand-computed values and sampling against a full per-leaf sort, using synthetic rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, expr, lit, xxhash64

from rostersift.llm.mixing import MixtureLevel, Mixture, leaf_budgets, mix
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, source string, n_tokens long"
LEAF_SIZES = {
    "web/en/a": 1000,
    "web/en/b": 50,
    "web/de/c": 100,
    "books/en/d": 120,
    "books/en/e": 500,
    "spam/en/f": 9000,
}
MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 2, "spam": 0}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "budgets"),
    [
        (200, 1, [45, 45, 30, 40, 40]),
        # Source b has too few tokens, and its shortfall goes only to its sibling a.
        (400, 1, [130, 50, 60, 80, 80]),
        # German also has a shortfall, which goes to English; domain shares are unchanged.
        (1000, 1, [450, 50, 100, 120, 280]),
        # The web domain exceeds its share only once the books domain is exhausted.
        (1700, 1, [930, 50, 100, 120, 500]),
        (1000, 2, [350, 100, 150, 200, 200]),
        (9000, 2, [2000, 100, 200, 240, 1000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, tokens, max_epochs, budgets
):
    leaves_df = make_df(
        spark,
        [(path.split("/"), size) for path, size in LEAF_SIZES.items()],
        "path array<string>, tokens long",
    )
    budget_rows = leaf_budgets(
        leaves_df, Mixture(MIXTURE_LEVELS, tokens=tokens, max_epochs=max_epochs)
    ).collect()
    assert {row.path[-1]: row.budget for row in budget_rows} == dict(
        zip("abcde", budgets, strict=True)
    )


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(spark, any_size):
    rng = random.Random(0)
    rows = [
        (doc_id, "big" if doc_id % 10 else "small", rng.randrange(20))
        for doc_id in range(20_000)
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    sampled_df = mix(
        docs_df, Mixture([MixtureLevel("source")], tokens=100_000, max_epochs=3, seed=7)
    )

    epochs_df = docs_df.withColumn("epoch", explode(expr("array(0L, 1L, 2L)")))
    tokens_by_source, expected = Counter(), []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < 50_000:
            expected.append(row)
            tokens_by_source[row.source] += row.n_tokens
    assert to_multiset(sampled_df.drop("draw")) == to_multiset(expected)
    assert {(row.source, row.epoch) for row in expected} == {
        ("big", 0),
        ("small", 0),
        ("small", 1),
        ("small", 2),
    }


def test_handles_edge_case_rows(spark):
    rows = [(1, None, 5), (2, None, None), (3, None, -4), *[(None, "tied", 30)] * 2]
    rows += [(4, "empty", 0), (5, "long", 2**40)]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "epoch")
    sampled_df = mix(
        docs_df, Mixture([MixtureLevel("source")], tokens=30, max_epochs=2)
    )
    assert sampled_df.columns == [*docs_df.columns, "draw"]
    upsampled_rows = [
        (doc_id, epoch, "extra") for doc_id in (1, 2, 3) for epoch in (0, 1)
    ]
    assert to_multiset(sampled_df.select("doc_id", "epoch", "path")) == to_multiset(
        [*upsampled_rows, *[(None, 0, "extra")] * 2, (5, 0, "extra")]
    )


def test_handles_empty_input(spark):
    assert (
        mix(
            make_df(spark, [], DOCUMENT_SCHEMA), Mixture([MixtureLevel("source")])
        ).collect()
        == []
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="epoch"):
        Mixture([MixtureLevel("source")], max_epochs=0)
