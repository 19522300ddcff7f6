"""Input datasets: folders that store each table as ``<name>.parquet``, either a single file or a folder of files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rostersift.sources.files import escape_glob

# Maximum number of bytes that one micro-batch reads from a backlog of files.
BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class InputTable:
    """A named table with an explicit schema, so that reading it does not trigger a schema inference job."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(
            f"{escape_glob(data_dir)}/{self.name}.parquet"
        )

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream, including any files added later."""
        # A streaming source path must be a folder or a glob; the braces form a glob that also matches a single file.
        path = f"{escape_glob(data_dir)}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
        )
