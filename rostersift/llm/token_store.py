"""Store a corpus as binary files of token ids, with random access to individual tokens.

Each task writes one ``.dac`` file made up of *segments*. A segment contains whole documents::

    8 bytes      magic bytes TOKDAC01
    int64        document count, then document ids, then token counts (little-endian)
    remainder    tokens, encoded as directly addressable codes

The Parquet table ``manifest`` in the same folder lists each segment and its position in the token
stream. It is written last and references only files from successful task attempts, so a lost executor
leaves at most an orphaned file that is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from rostersift.llm.addressable_codes import AddressableCodes, encode
from rostersift.llm.arrays import lengths_to_offsets, to_binary
from rostersift.llm.encoders import TextEncoder
from rostersift.llm.expressions import select_texts_with_id
from rostersift.llm.sharing import broadcast_model
from rostersift.llm.words import map_batches, slice_text_batches
from rostersift.operators.skew import skew_join
from rostersift.sources.files import resolve_hadoop_path, escape_glob
from rostersift.workspace import materialize, temporary_results

# A segment is flushed once it reaches this many tokens, which bounds writer and reader memory usage.
SEGMENT_TOKENS = 2**20

_MAGIC_BYTES = b"TOKDAC01"
_MANIFEST_SCHEMA = "part long, file string, offset long, bytes long, start long, n_tokens long, first_id long, last_id long"


class Segment(NamedTuple):
    """A segment's document ids, per-document token offsets and encoded tokens."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: AddressableCodes


def read_segment(uri: str, offset: int, size: int) -> Segment:
    """Read a segment listed in the manifest, without requiring Spark. Local files are memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        stream.seek(offset)
        data = memoryview(stream.read_buffer(size))
    if len(data) != size or bytes(data[:8]) != _MAGIC_BYTES:
        raise ValueError(f"{uri} holds no whole segment at byte {offset}.")
    n_docs = np.frombuffer(data, "<i8", 1, 8).item()
    doc_ids, lengths = np.frombuffer(data, "<i8", 2 * n_docs, 16).reshape(2, n_docs)
    return Segment(
        doc_ids, lengths_to_offsets(lengths), AddressableCodes(data[16 + 16 * n_docs :])
    )


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files. It must be accessible to both Spark and pyarrow on every executor."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: TextEncoder,
        end_id: int,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> TokenStore:
        """Tokenize ``(doc_id, text)`` rows into a new store at ``path``, in ascending id order.

        Texts are never truncated, and each is terminated by ``end_id``; null or empty text yields only
        ``end_id``. Rows with duplicate ids are all written, ordered by text. Rows with a null id are
        dropped, other columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        filesystem, folder = resolve_hadoop_path(spark, path)
        if filesystem.exists(folder.suffix("/manifest")):
            raise FileExistsError(f"{path} already holds a token store.")
        filesystem.mkdirs(folder)
        store = cls(spark, path)

        encoder_broadcast = broadcast_model(spark, encoder)
        write_partition = partial(
            _write_file,
            folder=store._folder(),
            encoder=encoder_broadcast,
            end_id=end_id,
            size=segment_tokens,
        )
        sorted_docs = (
            select_texts_with_id(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        with temporary_results():
            segments = materialize(
                map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
            )
            # The unpartitioned window is safe because its input has only one row per task.
            partition_offset = F.sum("tokens").over(Window.orderBy("part")) - col(
                "tokens"
            )
            partition_totals = segments.groupBy("part").agg(
                F.sum("n_tokens").alias("tokens")
            )
            with_offsets = segments.join(
                partition_totals.select("part", partition_offset.alias("before")),
                "part",
            )
            manifest = with_offsets.withColumn("start", expr("start + before")).drop(
                "part", "before"
            )
            manifest.write.parquet(f"{path}/manifest")
        encoder_broadcast.unpersist()
        return store

    def manifest(self) -> DataFrame:
        """Return each segment's ``file``, ``offset``, ``bytes``, ``start``, ``n_tokens``, ``first_id``, ``last_id``."""
        return self.spark.read.parquet(f"{escape_glob(self.path)}/manifest")

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (token stream offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
        segments = self.manifest().repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return segments.mapInArrow(
            partial(_read_documents, folder=self._folder()), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row whose ``position`` is within the token stream."""
        pages = expr(
            f"sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})"
        )
        lookups = positions.selectExpr(
            "CAST(position AS long)", f"position DIV {SEGMENT_TOKENS} AS page"
        )
        candidates = skew_join(
            lookups, self.manifest().withColumn("page", explode(pages)), ["page"]
        )
        matches = candidates.where(
            "position >= start AND position < start + n_tokens"
        ).sortWithinPartitions("position")
        return matches.mapInArrow(
            partial(_read_tokens, folder=self._folder()), "position long, token_id long"
        )

    def _folder(self) -> str:
        """Return the fully qualified folder path, so that tasks resolve the same location as Spark."""
        filesystem, folder = resolve_hadoop_path(self.spark, self.path)
        return filesystem.makeQualified(folder).toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            uri.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, end_id: int, size: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, token counts and tokens of each segment."""
    buffer, n_tokens = [], 0
    for batch in slice_text_batches(batches, size):
        ids, offsets = encoder.value.encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"].to_numpy().copy(),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], end_id),
            )
        )
        n_tokens += len(ids) + len(batch)
        if n_tokens >= size:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, n_tokens = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file unique to this task attempt, and yield its manifest rows."""
    segments = _encode_segments(batches, encoder, end_id, size)
    if (first_segment := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.dac"
    filesystem, path = _resolve_filesystem(f"{folder}/{filename}")
    manifest_rows, start = [], 0
    with filesystem.open_output_stream(path) as stream:
        for doc_ids, lengths, tokens in chain([first_segment], segments):
            data = (
                _MAGIC_BYTES
                + np.concatenate([[len(doc_ids)], doc_ids, lengths])
                .astype("<i8")
                .tobytes()
                + encode(tokens)
            )
            location = {
                "part": partition_id,
                "file": filename,
                "offset": stream.tell(),
                "bytes": len(data),
                "start": start,
            }
            manifest_rows.append(
                location
                | {
                    "n_tokens": len(tokens),
                    "first_id": doc_ids[0],
                    "last_id": doc_ids[-1],
                }
            )
            stream.write(data)
            start += len(tokens)
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _read_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        doc_ids, offsets, tokens = read_segment(
            f"{folder}/{row['file']}", row["offset"], row["bytes"]
        )
        ids = to_binary(tokens.decode().astype("<u4", copy=False), offsets)
        columns = {
            "doc_id": doc_ids,
            "start": row["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield pa.record_batch(columns)


def _read_tokens(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_bounds = np.flatnonzero(
            np.diff(batch["start"].to_numpy(), prepend=-1, append=-1)
        )
        for start, end in pairwise(segment_bounds.tolist()):
            (row,), positions = (
                batch[start : start + 1].to_pylist(),
                batch["position"][start:end].to_numpy(),
            )
            tokens = read_segment(
                f"{folder}/{row['file']}", row["offset"], row["bytes"]
            ).tokens
            ids = tokens.take(positions - row["start"]).astype(np.int64)
            yield pa.record_batch({"position": positions, "token_id": ids})
