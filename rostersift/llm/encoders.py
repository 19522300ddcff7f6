"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rostersift.llm.arrays import from_binary, lengths_to_offsets, to_binary
from rostersift.llm.words import WHITESPACE_SPLIT, WordCache, split_words

_MARKER = b"~"
_WORDS_PER_CALL = 200


class TextEncoder:
    """Encodes whole texts with any tokenizer. The tokenizer is loaded once and serialized with the job."""

    def __init__(self, path: str | Path):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. No special tokens are added; nulls count as empty."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        token_ids = [self._ids(text) for text in raw_texts]
        return np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))

    def _ids(self, text: bytes) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, which is much faster than encoding whole texts.

    Only valid for tokenizers that discard whitespace and tokenize each word independently, so that
    a text's token ids are exactly the concatenation of its words' token ids.
    """

    def __init__(self, path: str | Path):
        super().__init__(path)
        self._memory = WordCache(pa.binary())
        sample = pa.array(["One  word,\tthen\nanother 12 3 . "])
        if len(self._ids(_MARKER)) != 1 or not np.array_equal(
            self.encode(sample)[0], super().encode(sample)[0]
        ):
            raise ValueError(
                f"The ids of {path} depend on white space; use a TextEncoder."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids and offsets as `TextEncoder.encode`, using the word cache."""
        words = split_words(texts, WHITESPACE_SPLIT)
        token_ids, word_offsets = from_binary(
            self._memory.look_up(words, self._encode_words), "u4"
        )
        return token_ids, word_offsets[words.firsts]

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in marker-delimited batches, which halves the tokenization time per word."""
        marker_id = self._ids(_MARKER)[-1]
        encoded, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            token_ids = self._ids((b" %s " % _MARKER).join([*batch, b""]))
            marker_positions = np.flatnonzero(token_ids == marker_id)
            if len(marker_positions) == len(batch):
                encoded.append(token_ids[token_ids != marker_id])
                lengths.append(np.diff(marker_positions, prepend=-1) - 1)
            else:
                # A word contains the marker, so fall back to encoding each word separately.
                encoded += (ids_per_word := list(map(self._ids, batch)))
                lengths.append(list(map(len, ids_per_word)))
        return to_binary(
            np.concatenate(encoded), lengths_to_offsets(np.concatenate(lengths))
        )
