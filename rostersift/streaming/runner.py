"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rostersift.sources.files import escape_glob
from rostersift.sources.tables import Warehouse
from rostersift.workspace import temporary_results


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a ``read`` callable that returns the current contents of its main table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop the others and raise."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Restarting the job resumes them from their checkpoints."""
        for query in self.queries:
            query.stop()


def start_job(
    warehouse: Warehouse,
    writers: Mapping[str, DataStreamWriter],
    read: Callable[[], DataFrame],
    every: str | None,
) -> StreamJob:
    """Start each writer with its named checkpoint.

    ``every`` is a processing-time trigger interval such as ``1 minute``. If unset, the trigger is ``availableNow``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = [
        writer.option("checkpointLocation", warehouse.folder(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
        for name, writer in writers.items()
    ]
    return StreamJob(queries, read)


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch, then deletes its intermediate results."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)


def build_append_writer(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataStreamWriter:
    """Build a writer for Spark's Parquet file sink, whose metadata log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option(
        "path", warehouse.folder(table_name)
    )


def read_appended(
    warehouse: Warehouse, table_name: str, schema: StructType
) -> DataFrame:
    """Read the committed rows of a table written with `build_append_writer`."""
    return warehouse.spark.read.schema(schema).parquet(
        escape_glob(warehouse.folder(table_name))
    )
