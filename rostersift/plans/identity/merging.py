"""Merge each person's duplicate ids and rows into a single record."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from rostersift.functions.dates import timestamp_literal
from rostersift.operators.ordered import sum_before, with_running_aggregates
from rostersift.operators.profile import missing_conditions
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.fields import derived_columns
from rostersift.plans.identity.duplicates import cluster_people
from rostersift.plans.schema import (
    CLEAN_COLUMNS,
    RAW_FIELDS,
    STORED_SCHEMA,
    start_of_day,
)
from rostersift.sources.tables import Table
from rostersift.workspace import materialize, temporary_results

# These fields are taken from the same row to keep the address consistent.
ADDRESS_FIELDS = ("address", "city", "state", "zip_code")


def run_merge(
    employees: DataFrame,
    merged_table: Table,
    id_map_table: Table,
    null_id_table: Table,
    as_of: date,
) -> None:
    """Overwrite three tables: one record per person, each old id with its ``surviving_id``, and rows with a null id."""
    with temporary_results():
        clusters = materialize(cluster_people(employees))
        null_id_table.replace(employees.where("employee_id IS NULL"))
        id_map_table.replace(
            clusters.selectExpr("employee_id", "cluster_id AS surviving_id")
        )
        merged_table.replace(
            merge_people(
                employees, materialize(clusters.where("cluster_size > 1")), as_of
            )
        )


def merge_people(employees: DataFrame, clusters: DataFrame, as_of: date) -> DataFrame:
    """Return one record per cluster, keyed by its minimum id. Ids missing from ``clusters`` are singleton clusters.

    Each field takes the latest non-blank value, with timestamp ties broken by column values.
    Manager ids are remapped to their surviving ids, and self-references are set to null.
    """
    ranked = _rank_within_clusters(_join_clusters(employees, clusters), as_of)
    is_present = {
        name: ~is_missing
        for name, is_missing in missing_conditions(STORED_SCHEMA).items()
    }

    def get_latest_value(name: str) -> Column:
        return min_by(name, when(is_present[name], col("rank"))).alias(name)

    merged = ranked.groupBy("cluster_id").agg(
        *(
            get_latest_value(name)
            for name in RAW_FIELDS
            if name not in ("employee_id", *ADDRESS_FIELDS)
        ),
        min_by(struct(*ADDRESS_FIELDS), struct(~is_present["address"], "rank")).alias(
            "home"
        ),
        coalesce(F.max("cluster_size"), lit(1)).alias("merged_ids"),
    )
    enriched = merged.select(
        "*", "home.*", col("cluster_id").alias("employee_id")
    ).withColumns(derived_columns(as_of))
    return enriched.select(*CLEAN_COLUMNS, "merged_ids")


def _join_clusters(employees: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return rows with a non-null id, adding ``cluster_id``, ``cluster_size`` and ``manager_cluster``."""
    rows_with_id = employees.select(*STORED_SCHEMA.names).where(
        "employee_id IS NOT NULL"
    )
    managers = clusters.selectExpr(
        "employee_id AS manager_id", "cluster_id AS manager_cluster"
    )
    joined = skew_join(
        skew_join(rows_with_id, managers, ["manager_id"], "left"),
        clusters,
        ["employee_id"],
        "left",
    )
    return joined.withColumn("cluster_id", coalesce("cluster_id", "employee_id"))


def _rank_within_clusters(df: DataFrame, as_of: date) -> DataFrame:
    """Add each row's ``rank`` within its cluster, then remap ``manager_id``, so ranking uses the stored values."""
    sort_columns = ["staleness", *STORED_SCHEMA.names]
    with_staleness = df.withColumn(
        "staleness", timestamp_literal(start_of_day(as_of)) - col("updated_at")
    )
    flagged = with_staleness.withColumns(
        {f"no_{name}": isnull(name) for name in sort_columns}
    )
    nulls_last_order = [
        column for name in sort_columns for column in (f"no_{name}", name)
    ]
    ranked = with_running_aggregates(
        flagged, ["cluster_id"], nulls_last_order, rank=sum_before(lit(1))
    )
    manager_id = nullif(coalesce("manager_cluster", "manager_id"), col("cluster_id"))
    return ranked.withColumns(
        {"rank": coalesce("rank", lit(0)), "manager_id": manager_id}
    )
