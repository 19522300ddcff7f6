"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of text and has its own
posting list for each term, so even the most frequent term never produces a large row or a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)

from rostersift.llm.arrays import (
    slice_by_size,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from rostersift.llm.expressions import lower_ascii
from rostersift.llm.words import (
    ALPHANUMERIC_LOWER,
    BATCH_BYTES,
    map_batches,
    split_words,
    slice_text_batches,
)
from rostersift.sources.files import escape_glob
from rostersift.workspace import materialize, materialize_with_metrics

SEGMENT_BYTES = BATCH_BYTES
# Phrases are broadcast in blocks of about this many terms; each block takes one pass over the index.
BLOCK_TERMS = 4_000_000

# A term is a run of digits, letters a-z and non-ASCII characters, matching the ALPHANUMERIC_LOWER tokenization rule.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATE_BATCH_SIZE = 1_000_000
# A posting is packed into one integer: the term code in the high bits, its segment position in this many low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

# Each segment has one row per term, with delta-encoded positions, and one row that lists its documents.
_INDEX_SCHEMA = "segment long, term binary, gaps binary, documents array<struct<doc_id: long, n_words: long>>"
_MATCH_COLUMNS = ("segment", "slot", "doc_id", "phrase_id", "start", "end")


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` the same way as the index; null yields an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(_TERM_PATTERN), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Each input row is a document, identified by its ``segment`` and its ``slot`` within it."""

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word of ``text`` without a shuffle, writing to a new directory ``path`` or to scratch space."""
        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        entries = map_batches(
            texts,
            partial(_build_inverted_index, segment_bytes=segment_bytes),
            _INDEX_SCHEMA,
        )
        if path is None:
            return cls(materialize(entries))
        entries.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(path)))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``slot``, ``doc_id`` and ``n_words`` of every document."""
        exploded = self.entries.select(
            "segment", posexplode("documents").alias("slot", "document")
        )
        return exploded.select("segment", "slot", "document.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """Find all matches of the ``(phrase_id, terms)`` rows; a phrase with no terms never matches.

        A match contains the terms in order, with at most ``slop`` intervening words in total. The shortest
        match at each start position is returned as ``segment``, ``slot``, ``doc_id``, ``phrase_id``,
        and the word offsets ``start`` (inclusive) and ``end`` (exclusive) within the document.
        """
        queries = phrases.where(size("terms") > 0).select(
            col("phrase_id").cast("long"), "terms"
        )
        queries, metrics = materialize_with_metrics(queries, terms=F.sum(size("terms")))
        block_count = math.ceil((metrics["terms"] or 1) / block_terms)
        block_id = pmod(xxhash64("phrase_id"), lit(block_count))
        matches = [
            self._search_block(queries.where(block_id == i).toArrow(), slop)
            for i in range(block_count)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(self, phrases: pa.Table, slop: int) -> DataFrame:
        spark = self.entries.sparkSession
        terms = phrases["terms"].combine_chunks()
        encoded = terms.flatten().cast(pa.binary()).dictionary_encode()
        term_count = len(encoded.dictionary)
        vocabulary = spark.createDataFrame(
            pa.table({"term": encoded.dictionary, "code": np.arange(term_count)})
        )
        phrase_groups = _group_phrases_by_length(
            phrases["phrase_id"].to_numpy(),
            encoded.indices.to_numpy(),
            terms.value_lengths().to_numpy(),
        )
        broadcast_phrases = spark.sparkContext.broadcast(phrase_groups)

        def search_segment(entries):
            return _search_segment(entries, broadcast_phrases.value, term_count, slop)

        relevant_entries = self.entries.join(
            broadcast(vocabulary), "term", "left"
        ).where("code IS NOT NULL OR term IS NULL")
        schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        return materialize(
            relevant_entries.drop("term")
            .groupBy("segment")
            .applyInArrow(search_segment, schema)
        )


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into segments and yield the index rows of each."""
    for segment, batch in enumerate(
        slice_text_batches(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = split_words(batch["text"], ALPHANUMERIC_LOWER)
        codes, terms = words.encode()
        positions = (
            np.sort(codes.astype(np.int64) << _POSITION_BITS | np.arange(len(codes)))
            & _POSITION_MASK
        )
        offsets = lengths_to_offsets(np.bincount(codes))
        gaps = np.diff(positions, prepend=0)
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], pa.array(words.counts())], ["doc_id", "n_words"]
        )
        document_list = to_lists(documents, np.array([0, len(documents)]))
        yield pa.record_batch(
            {
                "segment": np.full(len(terms) + 1, segment),
                "term": pa.array([None, *terms], pa.binary()),
                "gaps": to_binary(gaps.astype("<u4"), np.concatenate([[0], offsets])),
                "documents": pa.concat_arrays(
                    [document_list, pa.nulls(len(terms), document_list.type)]
                ),
            }
        )


def _group_phrases_by_length(
    ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, return the phrase ids and a matrix of term codes with one row per phrase."""
    starts = lengths_to_offsets(lengths)[:-1]
    return [
        (ids[lengths == n], codes[starts[lengths == n, None] + np.arange(n)])
        for n in np.unique(lengths)
    ]


def _search_segment(
    entries: pa.Table,
    phrase_groups: list[tuple[np.ndarray, np.ndarray]],
    term_count: int,
    slop: int,
) -> pa.Table:
    """Match a block of phrases against the posting lists of one segment."""
    documents = pc.list_flatten(entries["documents"]).combine_chunks()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    posting_lists = entries.select(["code", "gaps"]).drop_null().sort_by("code")
    postings = _Postings(
        posting_lists["code"].to_numpy(),
        posting_lists["gaps"].combine_chunks(),
        term_count,
    )

    matches = []
    for ids, terms in phrase_groups:
        for phrase_idx, start, end in postings.occurrences(terms, slop):
            slot = np.searchsorted(doc_offsets, start, "right") - 1
            segment = np.full(len(slot), entries["segment"][0].as_py())
            doc_id = documents.field("doc_id").take(slot)
            columns = [
                segment,
                slot,
                doc_id,
                ids[phrase_idx],
                start - doc_offsets[slot],
                end - doc_offsets[slot],
            ]
            matches.append(
                pa.record_batch(columns, list(_MATCH_COLUMNS)).filter(
                    end <= doc_offsets[slot + 1]
                )
            )
    return pa.Table.from_batches(
        matches, pa.schema([(name, pa.int64()) for name in _MATCH_COLUMNS])
    )


class _Postings:
    """The decoded posting lists of one segment, stored as a single sorted array."""

    def __init__(self, codes: np.ndarray, gaps: pa.Array, term_count: int):
        deltas, offsets = from_binary(gaps, "<u4")
        prefix_sums = lengths_to_offsets(deltas)
        lengths = np.diff(offsets)
        keys = prefix_sums[1:] + np.repeat(
            (codes << _POSITION_BITS) - prefix_sums[offsets[:-1]], lengths
        )
        self.keys = np.append(keys, (term_count + 1) << _POSITION_BITS)
        self.lengths = np.zeros(term_count, np.int64)
        self.lengths[codes] = lengths
        self.offsets = lengths_to_offsets(self.lengths)

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a value far past the segment if none."""
        base = terms.astype(np.int64) << _POSITION_BITS
        return (
            self.keys[
                np.searchsorted(self.keys, base + np.minimum(positions, _POSITION_MASK))
            ]
            - base
        )

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as row indices into ``terms``, start positions and end positions.

        Candidate starts come from the rarest term's posting list, shifted by its offset in the phrase. The other
        terms filter them in order of increasing frequency, so long lists are only probed for the few that remain.
        """
        eligible_rows = np.flatnonzero((self.lengths > 0)[terms].all(axis=1))
        terms = terms[eligible_rows]
        by_frequency = np.argsort(self.lengths[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), by_frequency[:, 0]]
        for batch in slice_by_size(
            self.lengths[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            counts = self.lengths[rarest_terms[batch]]
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
            start = (
                self.keys[concat_ranges(self.offsets[rarest_terms[batch]], counts)]
                & _POSITION_MASK
            ) - by_frequency[phrase_idx, 0]
            if slop:
                shifted_starts = (start[:, None] - np.arange(slop + 1)).ravel()
                phrase_idx, start = np.unique(
                    [np.repeat(phrase_idx, slop + 1), shifted_starts], axis=1
                )
            phrase_idx = phrase_idx[start >= 0]
            start = start[start >= 0]

            for offsets in by_frequency.T[0 if slop else 1 :]:
                offset = offsets[phrase_idx]
                distance = self.next_position(
                    terms[phrase_idx, offset], start + offset
                ) - (start + offset)
                within_slop = distance <= np.where(offset > 0, slop, 0)
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            # Each term is within slop of its expected position; scan in order to confirm the match and find its end.
            end = start
            for term in terms.T:
                end = self.next_position(term[phrase_idx], end) + 1
            is_match = end - start <= terms.shape[1] + slop
            yield eligible_rows[phrase_idx[is_match]], start[is_match], end[is_match]
