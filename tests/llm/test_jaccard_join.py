"""Tests for the Jaccard similarity join against a brute-force all-pairs reference, using synthetic texts."""

import random
from fractions import Fraction

import pytest

from rostersift.llm import jaccard_join
from rostersift.llm.jaccard_join import find_optimal_boundary, link_similar
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import to_multiset, make_df


def generate_near_duplicates():
    """Generate near-duplicate texts of varying lengths through repeated random edits, some with a shared footer."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([2, 5, 6, 8, 9, 12, 20, 40, 90, 300] * 2):
        variants = [
            generate_words(seed, length, vocabulary=12)
            + generate_words("footer", 15 * (seed > 12))
        ]
        for _ in range(11):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(3), 12
            )
            variants.append(words)
        texts += variants
    rng.shuffle(texts)
    return dict(enumerate(texts, -10))


def brute_force_jaccard_join(texts, threshold):
    shingle_sets = {
        doc_id: {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in texts.items()
    }
    neighbors = {
        left_id: [
            right_id
            for right_id, b in shingle_sets.items()
            if a and left_id != right_id and len(a & b) >= threshold * len(a | b)
        ]
        for left_id, a in shingle_sets.items()
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for _ in shingle_sets:
        labels = {
            doc_id: min([label, *map(labels.get, neighbors[doc_id])])
            for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    ("threshold", "settings"),
    [
        ("0.75", {}),
        ("0.75", {"boundary": 0, "cell_shingles": 1}),
        ("0.75", {"boundary": 1000, "cell_shingles": 1}),
        ("0.4", {"boundary": 8, "subset_size": 3, "cell_shingles": 300}),
    ],
    ids=["by_cost", "all_heavy", "all_light", "mixed"],
)
def test_every_join_strategy_matches_brute_force(spark, threshold, settings):
    texts = generate_near_duplicates()
    linked_df = link_similar(
        documents(spark, texts), threshold=float(threshold), **settings
    )
    assert to_multiset(linked_df) == to_multiset(
        brute_force_jaccard_join(texts, Fraction(threshold))
    )


def test_links_large_clusters_of_exact_and_near_duplicates(spark, as_if_large):
    base = generate_words(0, 70)
    texts = {
        doc_id: [*base[: doc_id % 70], f"edit{doc_id}", *base[doc_id % 70 + 1 :]]
        for doc_id in range(150)
    }
    texts |= dict.fromkeys(range(200, 300), base)
    texts |= {
        doc_id: generate_words(doc_id, 30) + base[:30] for doc_id in range(300, 350)
    }
    assert to_multiset(
        link_similar(documents(spark, texts), cell_shingles=2000)
    ) == to_multiset(brute_force_jaccard_join(texts, Fraction(3, 4)))


def test_large_cluster_needs_linear_comparisons_without_link_counts(spark, monkeypatch):
    base = generate_words(0, 100)
    tail = generate_words(1, 100)
    texts = {
        doc_id: [*base[: doc_id % 90], f"edit{doc_id}", *base[doc_id % 90 + 1 :]]
        for doc_id in range(200)
    }
    # Add a chain of texts progressively less similar to the cluster, with a gap that disconnects the last two.
    texts |= {
        -shift: (base + tail)[shift : shift + 100] for shift in (8, 18, 28, 38, 60, 70)
    }
    original_verify = jaccard_join._verify
    candidate_counts = []

    def counting_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    clusters_df = link_similar(
        documents(spark, texts), count_links=False, cell_shingles=256
    )
    assert to_multiset(clusters_df) == to_multiset(
        row[:3] for row in brute_force_jaccard_join(texts, Fraction(3, 4))
    )
    assert sum(candidate_counts) < 4 * len(texts)


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    long_doc = [f"w{i}" for i in range(100_004)]
    texts = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        *[(3, "A  b\nc d e f g h i")] * 2,
        (4, "Two words"),
        (5, "two WORDS"),
        (6, "Étwo words"),
        (7, "étwo words"),
        (8, None),
        (9, ""),
        (10, " "),
        (11, long_doc),
        (12, long_doc[:75_004]),
        (13, long_doc[25_001:]),
        (14, "one text"),
        (14, "another text"),
        (None, "two words"),
    ]
    assert sorted(
        map(
            tuple,
            link_similar(
                with_conflicting_columns(documents(spark, texts), "set_id")
            ).collect(),
        )
    ) == [
        (1, 3, 1, 1),
        (2, 4, 1, 2),
        (3, 5, 1, 1),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
        (10, 0, 10, 0),
        (11, 100_000, 11, 1),
        (12, 75_000, 11, 1),
        (13, 74_999, 13, 0),
        (14, 1, 14, 0),
    ]


def test_handles_empty_input(spark):
    assert link_similar(documents(spark, {})).collect() == []


@pytest.mark.parametrize(("cells_per_list", "boundary"), [(1, 2), (5, 8), (40, 64)])
def test_longer_posting_lists_raise_light_heavy_boundary(
    spark, cells_per_list, boundary
):
    lengths = [2, 8, 64] * 40
    postings = [
        (f"{length}/{position}/{cell // 3 // cells_per_list}", length)
        for cell, length in enumerate(lengths)
        for position in range(length)
    ]
    signatures_df = make_df(spark, zip(lengths), "length int")
    assert (
        find_optimal_boundary(
            signatures_df,
            make_df(spark, postings, "key string, length int"),
            subset_size=2,
        )
        == boundary
    )
