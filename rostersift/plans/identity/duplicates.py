"""Link employee ids using exact and fuzzy record matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    size,
)

from rostersift.functions.text import folded
from rostersift.operators.components import connected_components
from rostersift.operators.similarity import edit_distance_join
from rostersift.operators.skew import many_to_many_join
from rostersift.workspace import materialize

# A match key (email, or name and birth date) shared by more ids than this is treated as a placeholder and ignored.
PLACEHOLDER_THRESHOLD = 20


def cluster_people(
    employees: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Return each employee id with its cluster's minimum id and size.

    Ids are linked if they share an email, or a first name, last name and birth date. Clusters are
    the connected components of the resulting graph.
    """
    rows_with_id = employees.where("employee_id IS NOT NULL")
    clusters = connected_components(
        _build_match_edges(rows_with_id, placeholder_threshold)
    ).withColumnRenamed("node", "employee_id")
    ids = rows_with_id.select("employee_id").distinct()
    return ids.join(clusters, "employee_id", "left").selectExpr(
        "employee_id",
        "coalesce(component, employee_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _build_match_edges(employees: DataFrame, placeholder_threshold: int) -> DataFrame:
    """Link each id to the minimum id with the same match key, building a star graph rather than all pairs."""
    email, first_name, last_name = (
        folded(col(name)) for name in ("email", "first_name", "last_name")
    )
    name_dob_key = array(first_name, last_name, col("birth_date").cast("string"))
    match_keys = explode(array(array(email), name_dob_key)).alias("trait")
    keyed_ids = (
        employees.select("employee_id", match_keys)
        .where(forall("trait", isnotnull))
        .distinct()
    )
    # One id over the threshold is enough to detect a placeholder, and Spark drops the rest before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("trait").orderBy("employee_id"))
    match_groups = (
        keyed_ids.withColumn("place", row_number)
        .where(col("place") <= placeholder_threshold + 1)
        .groupBy("trait")
        .agg(collect_list("employee_id").alias("ids"))
        .where(size("ids").between(2, placeholder_threshold))
    )
    return match_groups.select(
        explode("ids").alias("source"), array_min("ids").alias("target")
    )


def pair_similar_names(employees: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return id pairs with the same birth date and names within ``max_edits``, with their minimum edit distance.

    Distinct names are matched first, then joined back to their ids.
    """
    normalized = _normalize_names(employees)
    name_counts = materialize(normalized.groupBy("birth_date", "text").count())

    exact_matches = name_counts.where("count > 1").selectExpr(
        "birth_date", "text AS left_text", "text AS right_text", "0 AS edits"
    )
    fuzzy_matches = edit_distance_join(
        name_counts, None, max_edits, within=["birth_date"]
    )
    pairs = materialize(fuzzy_matches.unionByName(exact_matches))
    for side in ("left", "right"):
        id_lookup = normalized.toDF(f"{side}_holder", "birth_date", f"{side}_text")
        pairs = many_to_many_join(id_lookup, pairs, ["birth_date", f"{side}_text"])

    id_lookup = ("left_holder", "right_holder")
    return (
        pairs.where("left_holder <> right_holder")
        .groupBy(
            least(*id_lookup).alias("left_id"), greatest(*id_lookup).alias("right_id")
        )
        .agg(F.min("edits").alias("edits"))
    )


def _normalize_names(employees: DataFrame) -> DataFrame:
    """Return distinct rows of id, birth date and normalized full name (``text``), dropping those with nulls."""
    full_name = concat(folded(col("first_name")), lit(" "), folded(col("last_name")))
    return materialize(
        employees.select(
            "employee_id", "birth_date", full_name.alias("text")
        ).distinct()
    ).dropna()
