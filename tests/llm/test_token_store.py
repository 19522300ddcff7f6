"""Round-trip tests for addressable codes and token files with sequential and random access, using synthetic texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rostersift.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode,
)
from rostersift.llm.encoders import TextEncoder, WordEncoder
from rostersift.llm.recipe import ID_TOKENIZER, resolve_tokenizer_path
from rostersift.llm.token_store import TokenStore, read_segment
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import to_multiset, make_df

TEXT_FRAGMENTS = [
    "The",
    "it's",
    "'",
    "s",
    "ΟΔΟΣ",
    "İ",
    "e",
    "\u0301",
    "42",
    "!?",
    "~",
    "<|endoftext|>",
    "語",
    "😀",
    "\0",
    "\x1c",
]
WHITESPACE_CHARS = [" ", "\t", "\n", "\v", "\f", "\r", "\x85", "\xa0", "\u2003"]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(resolve_tokenizer_path(ID_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(ID_TOKENIZER)))


@pytest.mark.parametrize("size", [0, 1, 7, 64, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 9, 16, 32])
def test_codes_round_trip_with_sequential_and_random_access(size, bits):
    rng = np.random.default_rng(size)
    uniform_values = rng.integers(2**bits, size=size, dtype=np.uint32)
    for values in (
        uniform_values,
        uniform_values >> rng.integers(bits, size=size, dtype=np.uint32),
    ):
        codes = AddressableCodes(encode(values))
        indices = rng.permutation(size)
        assert codes.decode().tolist() == values.tolist()
        assert codes.take(indices).tolist() == values[indices].tolist()
        for invalid_index in (-1, size):
            with pytest.raises(IndexError):
                codes.take([invalid_index])


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9900 + [40_000] * 100, np.uint32)
    assert find_optimal_widths(values) == [2, 14]
    assert 8 * len(encode(values)) < 3.4 * len(values)


@settings(deadline=None, max_examples=300)
@given(
    pieces=st.lists(
        st.sampled_from(TEXT_FRAGMENTS + WHITESPACE_CHARS) | st.text(max_size=3)
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, tokenizer, pieces):
    text = "".join(pieces)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(path)
    text_encoder = TextEncoder(path)
    assert (
        text_encoder.tokenizer.decode(
            text_encoder.encode(pa.array(["Two  words\n", None]))[0]
        )
        == "Two  words\n"
    )


def test_writes_token_stream_in_doc_id_order(
    spark, tmp_path, encoder, tokenizer, any_size
):
    texts = [(7 * i % 101 - 9, " ".join(generate_words(i, i))) for i in range(100)]
    texts += [
        (200, None),
        (201, ""),
        (202, " ".join(generate_words(0, 50_000))),
        (203, "b"),
        (203, "a"),
        (203, "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, "nameless")]), "part", "ids"
    )
    store = TokenStore.write(
        docs_df, str(tmp_path / "100% tokens"), encoder, end_id=1, segment_tokens=1000
    )

    stream, expected = [], []
    for doc_id, text in sorted(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, len(stream), len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        stream += token_ids
    assert to_multiset(store.documents()) == to_multiset(expected)

    valid_positions = [0, 0, *range(1, len(stream), 97), len(stream) - 1]
    tokens_df = store.tokens_at(
        make_df(spark, zip([*valid_positions, -1, len(stream), None]), "position long")
    )
    assert to_multiset(tokens_df) == to_multiset(
        (position, stream[position]) for position in valid_positions
    )


def test_reads_only_complete_files_listed_in_manifest(spark, tmp_path, encoder):
    store = TokenStore.write(
        documents(spark, {5: "a"}), str(tmp_path), encoder, end_id=1
    )
    (manifest_entry,) = store.manifest().collect()
    # Simulate a partial file left by a task attempt on a lost executor.
    truncated_path = Path(store.path, "tokens-000000-lost.dac")
    truncated_path.write_bytes(Path(store.path, manifest_entry.file).read_bytes()[:-8])

    assert [row.doc_id for row in store.documents().collect()] == [5]
    with pytest.raises(ValueError, match="no whole segment"):
        read_segment(str(truncated_path), manifest_entry.offset, manifest_entry.bytes)
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, {}), str(tmp_path), encoder, end_id=1)


def test_handles_empty_input(spark, tmp_path, encoder):
    assert (
        TokenStore.write(documents(spark, {}), str(tmp_path), encoder, end_id=1)
        .documents()
        .collect()
        == []
    )
