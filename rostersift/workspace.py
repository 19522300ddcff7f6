"""Scratch space on storage shared by all executors.

Intermediate results are written there as Parquet, so they survive executor loss and
Spark has accurate size statistics when it plans the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, ParamSpec

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rostersift.session import is_single_process
from rostersift.sources.files import resolve_hadoop_path, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")


class _IntermediateResult(NamedTuple):
    spark: SparkSession
    folder: str
    is_output: bool


# Scratch folders allocated in the innermost `temporary_results` scope, keyed by name.
_scoped_intermediates: ContextVar[dict[str, _IntermediateResult]] = ContextVar(
    "own_steps"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rostersift-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def allocate_scratch_folder(
    spark: SparkSession, prefix: str, is_output: bool = False
) -> str:
    """Return a unique path under this application's subfolder of the shared folder.

    The path is registered with the innermost `temporary_results` or `frees_steps` scope, if there is one.
    """
    name = f"{prefix}-{uuid.uuid4().hex}"
    folder = (
        f"{get_shared_folder(spark)}/rostersift/{spark.conf.get('spark.app.id')}/{name}"
    )
    _scoped_intermediates.get({})[name] = _IntermediateResult(spark, folder, is_output)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage and avoid recomputation."""
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, "step")
    with shuffle_files_freed(spark):
        rows.write.options(**_SCRATCH_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete only the scratch folders allocated inside the block.

    DataFrames built in the block must not be used after it exits.
    """
    token = _scoped_intermediates.set({})
    try:
        yield
    finally:
        intermediates = _scoped_intermediates.get()
        _scoped_intermediates.reset(token)
        _delete_intermediates(intermediates.values())


def frees_steps(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to delete its scratch folders on return, except outputs and folders its result still reads."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with temporary_results():
            result_df = job(*args, **kwargs)
            scope = _scoped_intermediates.get()
            names = _find_scanned_intermediates(result_df) | {
                name for name, entry in scope.items() if entry.is_output
            }
            retained = {name: scope.pop(name) for name in names}
        _scoped_intermediates.get({}).update(retained)
        return result_df

    return wrapper


def release_intermediates(df: DataFrame) -> None:
    """Immediately delete the current scope's scratch folders that ``df`` reads. ``df`` must not be used afterwards."""
    _delete_intermediates(
        [
            _scoped_intermediates.get().pop(name)
            for name in _find_scanned_intermediates(df)
        ]
    )


def _find_scanned_intermediates(rows: DataFrame) -> set[str]:
    """Return the current scope's folder names found in the scan root paths of ``rows`` or its subqueries."""
    if not _scoped_intermediates.get({}):
        return set()
    plan = rows._jdf.queryExecution().analyzed()
    path_segments = set()
    leaves = (
        leaf
        for query in (plan, *_scala_seq_to_list(plan.subqueriesAll()))
        for leaf in _scala_seq_to_list(query.collectLeaves())
    )
    for relation in (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ):
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            path_segments.update(
                relation.location().rootPaths().mkString("/").split("/")
            )
    return path_segments & _scoped_intermediates.get().keys()


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _delete_intermediates(intermediates: Iterable[_IntermediateResult]) -> None:
    for intermediate in intermediates:
        fs, path = resolve_hadoop_path(intermediate.spark, intermediate.folder)
        fs.delete(path, True)
