"""Tests for recompression anchor consistency and substring deduplication against brute force, using synthetic texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersift.llm.recompression import compute_window_anchors
from rostersift.llm.substring_dedup import remove_repeats
from rostersift.llm.words import hash_all
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import to_multiset

# Repeat short patterns, since periodic runs (period 1, 2 and so on) are the hard cases for consistent parsing.
PERIODIC_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 12)), max_size=12
).map(lambda runs: "".join(pattern * count for pattern, count in runs))


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(PERIODIC_TEXT_STRATEGY, min_size=4, max_size=4),
    window=st.sampled_from([1, 2, 7, 16, 50]),
)
def test_anchor_depends_only_on_window_content(parts, window):
    text = parts[0].join(["", *parts[1:], ""])
    anchors = compute_window_anchors(hash_all(char.encode() for char in text), window)
    anchor_by_window = {}
    for start in range(len(text) - window + 1):
        assert (
            anchor_by_window.setdefault(text[start : start + window], anchors[start])
            == anchors[start]
        )


def test_anchors_are_shared_across_windows():
    anchors = compute_window_anchors(
        hash_all(word.encode() for word in generate_words(0, 20_000)), 50
    )
    assert len(np.unique(anchors)) < 20_000 / 8


@pytest.mark.parametrize(("window", "vocabulary"), [(50, 5000), (50, 2), (6, 4)])
def test_deduplication_matches_brute_force(spark, as_if_large, window, vocabulary):
    rng = random.Random(vocabulary)
    source_words = (
        generate_words(0, 300, vocabulary) + ["la"] * 120 + ["tick", "tock"] * 60
    )
    texts = {}
    for doc_id in range(-5, 75):
        spans = [
            (rng.randrange(len(source_words)), rng.randrange(2 * window))
            for _ in range(3)
        ]
        texts[doc_id] = [
            word
            for start, size in spans
            for word in source_words[start : start + size] + generate_words(doc_id, 3)
        ]
    texts |= {doc_id: texts[7] for doc_id in range(100, 130)}

    seen_windows, expected = set(), []
    for doc_id, words in texts.items():
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen_windows
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(w for i, w in enumerate(words) if i not in removed_indices),
            )
        )
        seen_windows.update(windows)
    assert to_multiset(
        remove_repeats(documents(spark, texts), window).drop("removed")
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    passage = generate_words(1, 50)
    other_passage = generate_words(2, 50)
    long_passage = generate_words(3, 200_000)
    texts = [
        *[(1, passage)] * 2,
        (2, "head\t" + "\n ".join(passage) + " tail "),
        (2, ["short"] * 52),
        (3, passage[:49]),
        (4, " ".join(passage).upper()),
        (5, other_passage + other_passage),
        (6, long_passage + passage),
        (7, passage + ["and"] + other_passage),
        (8, None),
        (9, " "),
        (None, other_passage),
    ]
    deduplicated_rows = remove_repeats(
        with_conflicting_columns(documents(spark, texts), "removed", "stretches")
    ).collect()
    assert to_multiset(
        (*row[:3], tuple(map(tuple, row.removed)), row.text)
        for row in deduplicated_rows
    ) == to_multiset(
        [
            *[(1, 50, 0, (), " ".join(passage))] * 2,
            (2, 52, 50, ((1, 51),), "head tail"),
            (2, 52, 0, (), " ".join(["short"] * 52)),
            (3, 49, 0, (), " ".join(passage[:49])),
            (4, 50, 0, (), " ".join(passage).upper()),
            (5, 100, 0, (), " ".join(other_passage + other_passage)),
            (6, 200_050, 50, ((200_000, 200_050),), " ".join(long_passage)),
            (7, 101, 100, ((0, 50), (51, 101)), "and"),
            (8, 0, 0, (), ""),
            (9, 0, 0, (), ""),
        ]
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, {})).collect() == []
