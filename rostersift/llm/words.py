"""Vectorized word splitting for text batches within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rostersift.llm.arrays import slice_by_size, from_binary, to_binary
from rostersift.llm.expressions import as_column

# To bound memory usage, tasks process at most this much text at a time, or a single text if it is larger.
SLICE_BYTES = 2 * 2**20
WORD_CACHE_BYTES = 32 * 2**20
_PIECE_BYTES = 2**19
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE_BYTE = ord(" ")


def build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


WHITESPACE_SPLIT = build_translation_table(WHITE_SPACE, lower=False)
WHITESPACE_SPLIT_LOWER = build_translation_table(WHITE_SPACE, lower=True)
ALPHANUMERIC_LOWER = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


class Words(NamedTuple):
    """The words in a batch of texts, indexed consecutively.

    ``data`` holds each word followed by one space. Word ``i`` starts at byte ``bounds[i]``, and text
    ``t`` starts at word ``firsts[t]``; both arrays include a final end offset.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.firsts)

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words, returning their indices and the list of distinct words."""
        encoded = to_binary(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy(), _to_word_list(encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, distinct_words = self.encode()
        return hash_all(distinct_words)[indices]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash of the bytes in each word range."""
        data = self.data.tobytes()
        spans = map(slice, self.bounds[starts].tolist(), self.bounds[ends].tolist())
        return hash_all(data[span] for span in spans).view(np.int64)


class WordCache:
    """A size-bounded cache of per-word results. Entries are never evicted, since common words appear early."""

    def __init__(self, value_type: pa.DataType, capacity_bytes: int = WORD_CACHE_BYTES):
        self._capacity = capacity_bytes
        self._pieces = [
            pa.record_batch(
                {"word": pa.array([], pa.binary()), "value": pa.array([], value_type)}
            )
        ]

    def look_up(
        self, words: Words, compute: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return a value for every word, passing any distinct cache misses to ``compute`` in a single call."""
        encoded = to_binary(words.data, words.bounds).dictionary_encode()
        cached = pa.Table.from_batches(self._pieces)
        # Build the hash table from the batch's few distinct words so that it fits in the CPU cache.
        matches = pc.index_in(cached["word"], value_set=encoded.dictionary)
        indices = matches.drop_null().to_numpy()
        values = cached["value"].filter(matches.is_valid()).combine_chunks()
        if len(misses := np.delete(np.arange(len(encoded.dictionary)), indices)):
            new_words = encoded.dictionary.take(misses)
            new_entries = pa.record_batch(
                {"word": new_words, "value": compute(_to_word_list(new_words))}
            )
            indices = np.concatenate([indices, misses])
            values = pa.concat_arrays([values, new_entries["value"]])
            if cached.nbytes < self._capacity:
                # Append to the last chunk only; copying the whole cache each time would double its memory usage.
                partial_chunks = (
                    [self._pieces.pop()]
                    if self._pieces[-1].nbytes < _PIECE_BYTES
                    else []
                )
                self._pieces.append(pa.concat_batches([*partial_chunks, new_entries]))
        return values.take(np.argsort(indices)).take(encoded.indices)


def _to_word_list(words: pa.Array) -> list[bytes]:
    """Convert an Arrow array of words to a list, stripping each word's trailing space."""
    return from_binary(words, "u1")[0].tobytes().split(b" ")[:-1]


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words using a table from `build_translation_table`. Null texts have no words."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    raw, text_offsets = from_binary(terminated, "u1")
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != _SPACE_BYTE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    data = data[keep_mask]
    bounds = np.concatenate([[0], np.flatnonzero(data == _SPACE_BYTE) + 1])
    return Words(data, bounds, np.searchsorted(word_ends, text_offsets))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized text is kept whole."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit in bytes, for rows that may be very wide."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused, so release memory that the allocator would otherwise retain after the task.
        pa.default_memory_pool().release_unused()

    _ensure_batch_size_limit(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def map_texts(
    func: Callable[[pa.Array], Sequence], column: Column | str, data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``column``, producing one value per text."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([pa.array(func(chunk["text"])) for chunk in chunks])

    _ensure_batch_size_limit(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter that uses its result.
    return arrow_udf(apply_to_batch, data_type).asNondeterministic()(
        as_column(column).cast("string")
    )


def word_count(column: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        lambda texts: split_words(texts, WHITESPACE_SPLIT).counts(), column, "long"
    )


def _ensure_batch_size_limit(spark: SparkSession) -> None:
    """Set an Arrow batch size limit if none is configured, since the JVM and Python each buffer several batches."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        # Spark flushes a batch only after it exceeds the limit. Leave headroom so the overflow needs no extra slice.
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES * 15 // 16))
