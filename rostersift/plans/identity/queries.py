"""Entity resolution jobs for the dataset's stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.identity.duplicates import cluster_people, pair_similar_names
from rostersift.plans.identity.merging import run_merge
from rostersift.plans.schema import AS_OF, STORED
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps


@frees_steps
def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that belong to the same person, matching on email or on name and birth date."""
    return cluster_people(STORED.read(spark, data_dir))


@frees_steps
def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs with the same birth date and similar names for manual review."""
    return pair_similar_names(STORED.read(spark, data_dir))


def merge_duplicate_persons(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Merge each person's ids and rows into one record, and write the mapping from old ids to surviving ids."""
    warehouse = Warehouse(spark, output)
    merged_table, id_map_table, null_id_table = map(
        warehouse.table, ("employees_merged", "surviving_ids", "rows_without_id")
    )
    run_merge(
        STORED.read(spark, data_dir), merged_table, id_map_table, null_id_table, as_of
    )
    return merged_table.read()
