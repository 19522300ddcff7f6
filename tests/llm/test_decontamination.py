"""Tests for positional index search against a brute-force scan, and for contamination detection on synthetic texts."""

import random

import pytest

from rostersift.llm.decontamination import measure_contamination
from rostersift.llm.definitions import BENCHMARK_CONTAMINATION
from rostersift.llm.positional_index import PositionalIndex
from rostersift.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_matches_sql,
    write_tables,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = generate_words("item", 20)


def brute_force_phrase_search(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: generate_words(doc_id, rng.randrange(60), vocabulary=5)
        for doc_id in range(40)
    }
    phrases = {
        phrase_id: generate_words(-phrase_id, 1 + phrase_id % 5, vocabulary=6)
        for phrase_id in range(1, 30)
    }
    PositionalIndex.build(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes=500
    )

    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases_df = make_df(
        spark,
        [*phrases.items(), (98, []), (99, None)],
        "phrase_id long, terms array<string>",
    )
    matches_df = index.search(phrases_df, slop, block_terms=50).select(
        "doc_id", "phrase_id", "start", "end"
    )
    assert to_multiset(matches_df) == to_multiset(
        (doc_id, phrase_id, *span)
        for doc_id, words in texts.items()
        for phrase_id, phrase in phrases.items()
        for span in brute_force_phrase_search(words, phrase, slop)
    )


def test_counts_hits_and_applies_five_percent_threshold(spark, any_size):
    texts = [
        (1, ", ".join(BENCHMARK_ITEM).upper()),
        (2, BENCHMARK_ITEM[:12]),
        (3, BENCHMARK_ITEM[:13] + generate_words(3, 247)),
        (4, BENCHMARK_ITEM[:13] + generate_words(4, 248)),
        (5, "say: Short one! short one"),
        (6, None),
        (7, ""),
        (8, generate_words(8, 300_000) + BENCHMARK_ITEM),
        (8, "another text"),
        *[(None, "short one")] * 2,
        (9, "nameless"),
    ]
    items = [
        (10, " ".join(BENCHMARK_ITEM)),
        (9, " ".join(BENCHMARK_ITEM[7:])),
        *[(2, "short one")] * 2,
    ]
    items += [(3, None), (4, "?"), (None, "nameless")]
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    report_df = measure_contamination(
        with_conflicting_columns(docs_df, "n_hit"),
        with_conflicting_columns(benchmark_df, "terms"),
    )
    assert to_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report_df.collect()
    ) == to_multiset(
        [
            (1, 20, 20, (9, 10), True),
            (2, 12, 0, (), False),
            (3, 260, 13, (10,), True),
            (4, 261, 13, (10,), False),
            (5, 5, 4, (2,), True),
            (6, 0, 0, (), False),
            (7, 0, 0, (), False),
            (8, 300_020, 20, (9, 10), False),
            (8, 2, 0, (), False),
            *[(None, 2, 2, (2,), True)] * 2,
            (9, 1, 1, (), True),
        ]
    )


def test_slop_matches_passage_with_inserted_word(spark):
    index = PositionalIndex.build(
        documents(spark, {1: [*BENCHMARK_ITEM[:10], "um", *BENCHMARK_ITEM[10:]]})
    )
    benchmark_df = make_df(spark, [(1, " ".join(BENCHMARK_ITEM))], BENCHMARK_SCHEMA)
    assert [
        measure_contamination(index, benchmark_df, slop=slop).first().n_hit
        for slop in (0, 1)
    ] == [0, 21]


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ({}, [(1, "a")]),
        ({1: "a", 2: None}, []),
        ({1: None}, [(1, "a")]),
        ({1: "É a b"}, [(9, "a"), (10, "b"), (1, "é")]),
    ],
)
def test_matches_reference_sql_for_empty_tables_and_item_id_digest(
    spark, tmp_path, texts, items
):
    tables = {
        "documents": documents(spark, texts),
        "benchmark": make_df(spark, items, BENCHMARK_SCHEMA),
    }
    assert_matches_sql(
        benchmark_contamination(spark, write_tables(tmp_path, **tables)),
        BENCHMARK_CONTAMINATION,
        **tables,
    )
