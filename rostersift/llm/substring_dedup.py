"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression assigns each window of words an *anchor*, its longest interior symbol, which is the same for all
copies of the window. Consecutive windows with the same anchor form a *span*, so Spark shuffles one narrow
row per roughly ten words. Only spans whose anchor occurs in multiple documents are verified:
first as a whole, then window by window if that is inconclusive.

Two passages are considered equal if both their anchors and a 64-bit hash of their characters match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from rostersift.llm.arrays import lengths_to_offsets, concat_ranges, to_binary, to_lists
from rostersift.llm.expressions import select_texts_with_id
from rostersift.llm.recompression import compute_window_anchors
from rostersift.llm.words import (
    WHITESPACE_SPLIT,
    Words,
    map_batches,
    split_words,
    slice_text_batches,
)
from rostersift.operators.skew import prefilter, skew_join
from rostersift.workspace import frees_steps, materialize, release_intermediates

WINDOW_WORDS = 50

# The version is a hash of the text, which distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = (
    "doc_id long, version int, anchor long, start int, windows int, digest long"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


@frees_steps
def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each ``(doc_id, text)`` row yields
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges, and the remaining words as ``text``,
    joined by single spaces. All windows are matched against the original input, regardless of text length.

    Nothing is removed from null, empty or short texts, and repeats within one document are kept. Rows with
    the same id each produce a result and are not deduplicated against each other. Rows with a null id cannot
    be ordered and are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = select_texts_with_id(docs).withColumn("version", F.hash("text"))
    spans = materialize(
        map_batches(texts, partial(_find_spans, window=window), _SPAN_SCHEMA)
    )
    candidates = _join_shared_keys(spans, ["anchor"], "left_semi")
    release_intermediates(spans)

    is_duplicate = coalesce(col("doc_id") > col("first_doc"), lit(False))
    checked_spans = _join_shared_keys(candidates, ["anchor", "digest"], "left")
    # The first occurrence of a span represents all its duplicates in the window-level comparison.
    unresolved = _join_shared_keys(
        checked_spans.where(~is_duplicate).drop("first_doc"), ["anchor"], "left_semi"
    )
    unresolved_docs = prefilter(texts, unresolved, ["doc_id"]).join(
        _group_spans_by_document(unresolved), _DOCUMENT_KEY
    )
    windows = materialize(
        map_batches(unresolved_docs, partial(_split_spans, window=window), _SPAN_SCHEMA)
    )

    duplicates = checked_spans.unionByName(
        _join_shared_keys(windows, ["anchor", "digest"], "inner")
    ).where(is_duplicate)
    deduplicated = map_batches(
        texts.join(_group_spans_by_document(duplicates), _DOCUMENT_KEY, "left"),
        partial(_remove_spans, window=window),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _join_shared_keys(
    spans: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join spans to the ``first_doc`` of each key that occurs in multiple documents."""
    id_ranges = spans.groupBy(*join_keys).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_keys = materialize(id_ranges.where("first_doc < last_doc").drop("last_doc"))
    return materialize(skew_join(spans, shared_keys, join_keys, how))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into an array, whose size is at most twice the document's word count."""
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("anchor", "start", "windows")).alias("stretches")
    )


def _find_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], WHITESPACE_SPLIT)
        counts = np.maximum(words.counts() - window + 1, 0)
        starts = concat_ranges(words.firsts[:-1], counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        if len(starts):
            anchors = compute_window_anchors(words.hashes(), window)[starts]
            span_offsets = np.flatnonzero(
                np.concatenate(
                    [[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
                )
            )
            window_counts = np.diff(span_offsets, append=len(starts))
            yield _build_span_batch(
                batch,
                words,
                anchors[span_offsets],
                starts[span_offsets],
                window_counts,
                window,
            )


def _split_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split the spans in the ``stretches`` column into one span per window."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], WHITESPACE_SPLIT)
        anchors, starts, window_counts = _unpack_spans(batch, words)
        starts = concat_ranges(starts, window_counts)
        yield _build_span_batch(
            batch,
            words,
            np.repeat(anchors, window_counts),
            starts,
            np.ones_like(starts),
            window,
        )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    rows = np.searchsorted(words.firsts, starts, "right") - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
            "anchor": anchors,
            "start": (starts - words.firsts[rows]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "digest": words.digests(starts, starts + window_counts + window - 1),
        }
    )


def _unpack_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors, batch-relative word offsets and window counts of the spans in the ``stretches`` column."""
    anchors, starts, window_counts = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    span_counts = pc.list_value_length(batch["stretches"]).fill_null(0).to_numpy()
    return anchors, starts + np.repeat(words.firsts[:-1], span_counts), window_counts


def _remove_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by the spans in the ``stretches`` column."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], WHITESPACE_SPLIT)
        _, starts, window_counts = _unpack_spans(batch, words)
        size = len(words.bounds)
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + window_counts + window - 1, minlength=size
        )
        is_removed = np.cumsum(deltas)[:-1] > 0

        lengths = np.diff(words.bounds)
        remaining_texts = to_binary(
            words.data[np.repeat(~is_removed, lengths)],
            lengths_to_offsets(lengths * ~is_removed)[words.firsts],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.firsts]),
                "removed": _word_ranges(np.flatnonzero(is_removed), words.firsts),
                "text": pa.array(
                    [text[:-1] for text in remaining_texts.to_pylist()], pa.binary()
                ),
            }
        )


def _word_ranges(positions: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    """Merge ascending word ``positions`` into maximal contiguous ranges, relative to the start of each document."""
    rows = np.searchsorted(doc_offsets, positions, "right") - 1
    span_offsets = np.flatnonzero(np.diff(positions + rows, prepend=-2) > 1)
    starts = positions[span_offsets] - doc_offsets[rows[span_offsets]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(span_offsets, append=len(positions))],
        ["start", "end"],
    )
    return to_lists(spans, np.searchsorted(positions[span_offsets], doc_offsets))
