"""Read text tables from a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersift.sources.files import escape_glob


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full ``<table_name>.parquet`` table from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")
