"""Tests for trie-based token counts against exhaustive segmentation and a reference tokenizer. Texts are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rostersift.llm.recipe import COUNTING_VOCABULARY, resolve_tokenizer_path
from rostersift.llm.token_counts import UnigramModel, count_tokens
from rostersift.llm.words import WHITESPACE_SPLIT, split_words
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset


def count_tokens_per_word(model, words):
    return model.count_words(
        split_words(pa.array([" ".join(words)]), WHITESPACE_SPLIT)
    ).tolist()


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(text[len(piece) :], pieces)
        )


@settings(deadline=None)
@given(
    scores=st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-6, -1)
    ),
    words=st.lists(st.text("abé", min_size=1, max_size=8)),
)
def test_counts_match_optimal_segmentation(scores, words):
    scores = dict.fromkeys("▁abé", -3) | scores
    optimal_costs = [
        min(
            (-sum(map(scores.get, pieces)), len(pieces))
            for pieces in enumerate_segmentations(f"▁{word}", scores)
        )
        for word in words
    ]
    assert count_tokens_per_word(UnigramModel(scores), words) == [
        n_tokens for _, n_tokens in optimal_costs
    ]


def test_counts_match_reference_tokenizers_with_public_vocabulary(sample_dir):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    model = UnigramModel.from_sentencepiece(path)
    words = " ".join(
        pq.read_table(Path(sample_dir, "documents.parquet"))["text"].to_pylist()[:200]
    ).split()
    counts = count_tokens_per_word(model, words)

    reference_model = Unigram(
        [("<unk>", -20.0), *model.log_probabilities.items()], unk_id=0
    )
    assert counts == [len(reference_model.tokenize(f"▁{word}")) for word in words]
    sentencepiece_total = sum(
        map(
            len,
            SentencePieceProcessor(model_file=str(path)).encode(words, num_threads=1),
        )
    )
    assert 0.95 < sum(counts) / sentencepiece_total < 1.05


def test_handles_edge_case_rows(spark):
    model = UnigramModel({"▁": -2, "a": -2, "b": -2, "▁a": -3, "ab": -1})
    texts = [*[(1, "ab a\n abab")] * 2, (None, "語"), (2, None), (3, ""), (4, " ")]
    texts += [(5, "ab" * 100_000), (6, "a " * 10**6)]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens")
    counts_df = count_tokens(docs_df, model)
    assert counts_df.columns == [*docs_df.columns, "n_pre_tokens"]
    assert to_multiset(
        counts_df.select("doc_id", "n_pre_tokens", "n_tokens")
    ) == to_multiset(
        [
            (1, 3, 6),
            (1, 3, 6),
            (None, 1, 4),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
            (5, 1, 100_001),
            (6, 10**6, 10**6),
        ]
    )
    assert count_tokens(documents(spark, {}), model).collect() == []
