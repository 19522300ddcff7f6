"""Incremental exact deduplication using only DataFrame operations.

The index is a Parquet table of text digests, bucketed and sorted by digest. Each new batch is matched
against it with a sort-merge join that shuffles only the batch, regardless of the index size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, sha2, unhex

from rostersift.llm.expressions import select_texts_with_id, lower_ascii
from rostersift.operators.skew import get_shuffle_partitions, skew_join
from rostersift.sources.files import Folder, resolve_hadoop_path
from rostersift.workspace import frees_steps, materialize

_BUCKET_COUNT_FILE = "buckets"


class DigestIndex:
    """An index of ingested text digests that persists across sessions. Concurrent writers are not supported.

    ``buckets`` applies only when creating a new index, and defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        folder = Folder(spark, path)
        fs, digests_path = resolve_hadoop_path(spark, f"{path}/digests")
        if not folder.exists(_BUCKET_COUNT_FILE):
            fs.mkdirs(digests_path)
            folder.create(
                _BUCKET_COUNT_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(folder.read(_BUCKET_COUNT_FILE))

        # Spark reads bucketing metadata only from the catalog, so register the directory as an external table.
        table_uri = fs.makeQualified(digests_path).toString()
        self._table = (
            f"digest_index_{hashlib.sha256(table_uri.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{address}}""",
            address=table_uri,
        )

    def read(self) -> DataFrame:
        """Return the SHA-256 ``digest`` of each indexed text and the ``keep_id`` of its retained document."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, with one partition per bucket."""
        return self._merge(df, "left_anti")

    @frees_steps
    def admit(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch of ``(doc_id, text)`` rows and append its new digests to the index.

        Texts are duplicates if they match after ASCII lowercasing. Documents from earlier batches take
        precedence; within a batch, the highest id is kept. Returns ``doc_id``, ``keep_id``, ``group_size``
        (the number of batch rows with that text), ``kept`` and ``text_sha256``. Idempotent: rerunning a
        batch, even after a partial failure, returns the same result and appends no duplicates.

        Texts are hashed in full, with nulls treated as empty. Rows with the same id and text produce
        identical output rows. Rows with a null id are dropped, other columns are ignored, and an
        empty batch is a no-op.
        """
        digest = unhex(sha2(lower_ascii(col("text")), 256))
        hashed = materialize(
            select_texts_with_id(docs).select("doc_id", digest.alias("digest"))
        )
        groups = materialize(
            hashed.groupBy("digest").agg(
                F.max("doc_id").alias("largest"), count("*").alias("size")
            )
        )
        self.unseen(groups).select("digest", "largest").write.insertInto(self._table)

        # Most texts are new and unique, so only the duplicate groups need to be joined back.
        duplicate_groups = materialize(
            self._merge(groups, "inner").where("size > 1 OR keep_id <> largest")
        )
        keep_id = coalesce("keep_id", "doc_id")
        return skew_join(hashed, duplicate_groups, ["digest"], "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact_to(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Compact the index into a new directory with one sorted file per bucket, and return the new index.

        Each batch adds a file per bucket, and a growing corpus needs more ``buckets``. The source index is
        not modified. Call this method again to resume an interrupted compaction.
        """
        compacted = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted.unseen(self.read()).write.insertInto(compacted._table)
        return compacted

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )
