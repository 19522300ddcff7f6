"""Tests for batched word splitting against a per-text regular expression reference."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersift.llm.words import (
    ALPHANUMERIC_LOWER,
    WHITESPACE_SPLIT,
    WordCache,
    split_words,
    slice_text_batches,
    word_count,
)
from tests.support import assert_column_mapping


@pytest.mark.parametrize(
    ("rule", "find"),
    [
        (WHITESPACE_SPLIT, lambda raw: re.findall(rb"[^\x20\x09-\x0D]+", raw)),
        (
            ALPHANUMERIC_LOWER,
            lambda raw: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw.lower()),
        ),
    ],
)
@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text("aB9 \t\n\v\0\x1f\x7f.\xa0É語"), min_size=1))
def test_split_words_matches_regex(rule, find, texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], rule)
    codes, vocabulary = words.encode()
    actual = [
        [vocabulary[code] for code in codes[start:end]]
        for start, end in pairwise(words.firsts)
    ]
    assert actual == [find((text or "").encode()) for text in texts]


def test_batch_slices_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [chunk["text"].to_pylist() for chunk in slice_text_batches([batch], 4)] == [
        ["aa", None, "bb"],
        ["c" * 9],
        ["d"],
    ]


def test_full_cache_returns_correct_values():
    cache = WordCache(pa.int64(), capacity_bytes=8)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.append(words)
        return pa.array(map(len, words))

    for text in ("a", "bb a bb", "a bb", "a", ""):
        assert cache.look_up(
            split_words(pa.array([text]), WHITESPACE_SPLIT), compute_lengths
        ).tolist() == list(map(len, text.split()))
    assert cache_misses == [[b"a"], [b"bb"], [b"bb"]]


def test_word_count(spark):
    assert_column_mapping(
        spark, word_count, {None: 0, "": 0, " \n": 0, "one": 1, " a\tb\xa0c ": 2}
    )
