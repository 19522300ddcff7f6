"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new data. Here each write goes to a new
subdirectory and is then committed by writing a small version file. No files are ever deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    rank,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from rostersift.operators.skew import (
    anti_join_wide_rows,
    prefilter,
    get_shuffle_partitions,
)
from rostersift.sources.files import Folder, escape_glob
from rostersift.workspace import allocate_scratch_folder

_DATA_FOLDER_PATTERN = re.compile(r"rows-(?P<number>\d+)-[0-9a-f]+")
_PATCH_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]
_BUCKET_FIELD = StructField("key_bucket", IntegerType())


class Table(Protocol):
    """Interface for a job's target table, implemented by `FolderTable` and `DatabaseTable`."""

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. If it already exists, fail and leave it unchanged."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""

    def merge(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Atomically upsert ``df``, replacing all rows with matching keys."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def read_around(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return all rows matching ``keys_df`` on ``join_keys``, possibly with a few false positives."""

    def count(self) -> int:
        """Return the current row count."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: a ``base`` data directory, plus ``patches`` that upsert or delete rows by ``key``.

    With ``bucket_by``, each directory is hash-partitioned on those columns into ``buckets`` buckets.
    """

    number: int
    schema: dict
    base: str
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    batch_id: int | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    @property
    def struct(self) -> StructType:
        """The table schema as a `StructType`."""
        return StructType.fromJson(self.schema)

    def bucket(self) -> Column:
        """Return an expression that computes each row's bucket id."""
        bucket_cols = (
            col(name).try_cast(self.struct[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*bucket_cols), lit(self.buckets))


class FolderTable:
    """A merge-on-read Parquet table. Supports one writer at a time and any number of readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        max_patches: int = 16,
        bucket_by: Sequence[str] = (),
    ):
        """With a ``schema``, the table reads as empty until the first write.

        With ``bucket_by``, data is bucketed on those columns so that `read_around` can prune most buckets.
        The bucket count is the session's number of shuffle partitions.
        """
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.max_patches = max_patches
        self.bucket_by = list(bucket_by)
        self._versions = Folder(spark, f"{self.path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.exists("1.json")

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if nothing has been published."""

        def is_unpublished(version_number: int) -> bool:
            return not self._versions.exists(f"{version_number}.json")

        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )
        return self.version(latest_number) if latest_number else None

    def version(self, version_number: int) -> TableVersion:
        """Return a published version. Version numbers start at 1."""
        return TableVersion(**json.loads(self._versions.read(f"{version_number}.json")))

    def published(self) -> TableVersion:
        """Return the latest version; raise `FileNotFoundError` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return version

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the most recently committed micro-batch."""
        version = self.current()
        return version is not None and version.batch_id == batch_id

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of ``version``, by default the current one. Later writes do not affect the result."""
        version = version or (
            self.published() if self.schema is None else self.current()
        )
        if version is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._rows(version)

    def read_around(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return all rows matching ``keys_df`` on ``join_keys``, possibly with a few false positives.

        Buckets without a requested key are pruned, and the remaining rows are prefiltered before any shuffle.
        """
        version = self.current()
        if version is None or (
            version.patches and not set(join_keys) <= set(version.key)
        ):
            return prefilter(self.read(), keys_df, join_keys)
        bucket_filter = lit(True)
        if version.bucket_by and set(version.bucket_by) <= set(join_keys):
            bucket_filter = col(_BUCKET_FIELD.name).isin(
                keys_df.agg(collect_set(version.bucket())).first()[0]
            )
        return self._rows(
            version, lambda df: prefilter(df.where(bucket_filter), keys_df, join_keys)
        )

    def count(self) -> int:
        """Return the number of rows in the current version."""
        return self.read().count()

    def location(self) -> str:
        """Return the current data directory for external readers. Any patches must be compacted first."""
        version = self.published()
        if version.patches:
            raise ValueError(
                f"{self.path} has changes outside its main folder; call compact() first."
            )
        return f"{self.path}/{version.base}"

    def stage(self, df: DataFrame, batch_id: int | None = None) -> TableVersion:
        """Write ``df`` as the next version without publishing it."""
        current = self.current()
        version_number = current.number + 1 if current else 1
        bucket_spec = (
            {"bucket_by": self.bucket_by, "buckets": get_shuffle_partitions(self.spark)}
            if self.bucket_by
            else {}
        )
        version = TableVersion(
            version_number,
            df.schema.toNullable().jsonValue(),
            base="",
            batch_id=batch_id,
            **bucket_spec,
        )
        return replace(version, base=self._write(df, version))

    def publish(self, version: TableVersion) -> None:
        """Commit a staged version; raise `FileExistsError` if another was published since it was staged."""
        self._versions.create(f"{version.number}.json", json.dumps(asdict(version)))

    def create(self, df: DataFrame) -> None:
        """Publish ``df`` as the first version; raise `FileExistsError` if the table already exists."""
        self.publish(replace(self.stage(df), number=1))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically overwrite the table with ``df``."""
        self.publish(self.stage(df, batch_id))

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        deleted: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, removing all existing rows whose key is in ``df`` or ``deleted``. Keys must not be null.

        Only the changes are written, as a patch that is merged on read. Beyond ``max_patches``, the patches
        are compacted into one, or the table is rewritten if they reach a quarter of the base row count.
        """
        current = self.current()
        if current is None:
            self.replace(df, batch_id)
            return
        if current.patches and list(current.key) != list(key_cols):
            raise ValueError(
                f"{self.path} is merged by {list(current.key)}, not by {list(key_cols)}"
            )
        if not set(current.bucket_by) <= set(key_cols):
            raise ValueError(
                f"{self.path} is divided by {list(current.bucket_by)}, which the key must include"
            )

        patch_df = df.to(current.struct).withColumn("_deleted", lit(False))
        if deleted is not None:
            patch_df = patch_df.union(
                deleted.select(*key_cols)
                .to(current.struct)
                .withColumn("_deleted", lit(True))
            )
        version = replace(
            current, number=current.number + 1, key=list(key_cols), batch_id=batch_id
        )
        patch_folder = self._write(
            patch_df.withColumn("_version", lit(version.number).cast("bigint")), version
        )
        version = replace(version, patches=[*current.patches, patch_folder])
        self.publish(
            self._compacted(version)
            if len(version.patches) > self.max_patches
            else version
        )

    def compact(self) -> None:
        """Merge the base and patches into a new base directory. Does nothing if there are no patches."""
        version = self.published()
        if version.patches:
            self.publish(self._rewritten(replace(version, number=version.number + 1)))

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data directories not needed by the last ``keep_versions`` versions or an in-progress write.

        These include orphans from failed or rejected writes, and can be deleted by a retention job.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        latest_number = self.published().number
        retained_versions = map(
            self.version, range(1, latest_number + 1)[-keep_versions:]
        )
        referenced_folders = {
            name
            for version in retained_versions
            for name in (version.base, *version.patches)
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(
                set(Folder(self.spark, self.path).names()) - referenced_folders
            )
            if (folder_match := _DATA_FOLDER_PATTERN.fullmatch(name))
            and int(folder_match["number"]) <= latest_number
        ]

    def _compacted(self, version: TableVersion) -> TableVersion:
        patch_row_count, base_row_count = (
            self._scan(version, folders).count()
            for folders in (version.patches, [version.base])
        )
        if 4 * patch_row_count >= base_row_count:
            return self._rewritten(version)
        compacted_df = _get_latest_patch_rows(
            self._scan(version, version.patches, _PATCH_FIELDS), version
        )
        return replace(version, patches=[self._write(compacted_df, version)])

    def _rewritten(self, version: TableVersion) -> TableVersion:
        return replace(
            version, base=self._write(self._rows(version), version), patches=[]
        )

    def _rows(
        self,
        version: TableVersion,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the patches into the base, after applying ``key_filter`` to both."""
        columns = version.struct.names
        base_df = key_filter(self._scan(version, [version.base]))
        if not version.patches:
            return base_df.select(*columns)
        patches_df = key_filter(self._scan(version, version.patches, _PATCH_FIELDS))
        unchanged_df = anti_join_wide_rows(base_df, patches_df, version.key)
        return (
            _get_latest_patch_rows(patches_df, version)
            .where("NOT _deleted")
            .select(*columns)
            .union(unchanged_df.select(*columns))
        )

    def _scan(
        self,
        version: TableVersion,
        folders: Sequence[str],
        extra_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        paths = [f"{escape_glob(self.path)}/{name}" for name in folders]
        if not version.bucket_by:
            return self.spark.read.schema(
                StructType([*version.struct, *extra_fields])
            ).parquet(*paths)
        # Spark's partition discovery supports only one root path at a time.
        reader = self.spark.read.schema(
            StructType([*version.struct, *extra_fields, _BUCKET_FIELD])
        )
        return reduce(DataFrame.union, map(reader.parquet, paths))

    def _write(self, df: DataFrame, version: TableVersion) -> str:
        """Write ``df`` to a new data directory for ``version`` and return the directory name."""
        name = f"rows-{version.number}-{uuid.uuid4().hex}"
        writer = df.write
        if version.bucket_by:
            bucketed_df = _rebalance_by_bucket(
                df.withColumn(_BUCKET_FIELD.name, version.bucket())
            )
            writer = bucketed_df.sortWithinPartitions(
                _BUCKET_FIELD.name, *version.bucket_by
            ).write.partitionBy(_BUCKET_FIELD.name)
        writer.parquet(f"{self.path}/{name}")
        return name


def _rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket, splitting any bucket that a hot key makes too large for one task.

    Otherwise every task writes a file to every bucket, and both task and bucket counts grow with the table.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", _BUCKET_FIELD.name)
    # The rebalance hint is ignored without AQE, which Spark disables for stateful streaming micro-batches.
    return df.repartitionByRange(_BUCKET_FIELD.name, spark_partition_id())


def _get_latest_patch_rows(patches_df: DataFrame, version: TableVersion) -> DataFrame:
    """Return each key's rows and tombstones from the latest patch containing that key."""
    if len(version.patches) == 1:
        return patches_df
    version_rank = rank().over(
        Window.partitionBy(*version.key).orderBy(desc("_version"))
    )
    return (
        patches_df.withColumn("_recency", version_rank)
        .where("_recency = 1")
        .drop("_recency")
    )


class Warehouse:
    """The root directory for a job's tables, exports and streaming checkpoints."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """If ``path`` is omitted, allocate a new directory in the shared scratch space."""
        self.spark = spark
        self.path = (
            str(path).rstrip("/")
            if path
            else allocate_scratch_folder(spark, "warehouse", is_output=True)
        )

    def folder(self, name: str) -> str:
        """Return the path of the named subdirectory."""
        return f"{self.path}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> FolderTable:
        """Return the named table, which need not exist yet."""
        return FolderTable(self.spark, self.folder(name), schema, bucket_by=bucket_by)
