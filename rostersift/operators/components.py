"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rostersift.operators.skew import (
    HotKeys,
    find_hot_keys_from_counts,
    get_hot_key_threshold,
    skew_join,
)
from rostersift.workspace import (
    frees_steps,
    materialize,
    materialize_with_metrics,
    release_intermediates,
)


@frees_steps
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` linked to another by ``(source, target)`` edges.

    A component's id is its smallest node. Each iteration rehashes the nodes and merges each into its
    lowest-hash neighbour, removing a constant fraction of them regardless of graph topology. The
    iteration count is logarithmic in component size, and the edge count never increases.
    """
    merge_history = []
    edges = materialize(edges.where("source <> target"))
    for seed in count():
        leaders, hot_nodes = _materialize_with_hot_keys(
            _select_leaders(edges, seed), "node"
        )
        merge_history.append((leaders.drop("count"), hot_nodes))
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, *merge_history[-1]), edges=F.count("*")
        )
        release_intermediates(edges)
        edges = contracted
        if not metrics["edges"]:
            break

    labels, _ = merge_history.pop()
    # Only a high-degree node can be the leader of many nodes, so each iteration's hot keys also apply to its leaders.
    for leaders, hot_nodes in reversed(merge_history):
        joined = skew_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left", hot_nodes
        )
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    labels = materialize(labels)
    summaries = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("count")
    )
    components, hot_leaders = _materialize_with_hot_keys(summaries, "leader")
    return skew_join(labels, components, ["leader"], hot=hot_leaders).selectExpr(
        "node", "component", "count AS size"
    )


def _materialize_with_hot_keys(
    counts: DataFrame, key: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize an aggregate and derive its input's hot keys from ``count``, avoiding another scan."""
    materialized, metrics = materialize_with_metrics(counts, count=F.max("count"))
    has_hot_keys = (metrics["count"] or 0) > get_hot_key_threshold(counts.sparkSession)
    return materialized, (
        find_hot_keys_from_counts(materialized, [key]) if has_hot_keys else HotKeys()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree and leader: the lowest-hash node among itself and its neighbours."""
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node", f"{min_hash_endpoint} AS first"
    )
    leader = expr(f"min_by(first, xxhash64({seed}, first)) AS leader")
    return endpoints.groupBy("node").agg(leader, F.count("*").alias("count"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each edge's endpoints with their leaders, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            hot=hot_nodes,
        )
    remaining_edges = edges.where("source_leader <> target_leader")
    return remaining_edges.selectExpr(
        "least(source_leader, target_leader) AS source",
        "greatest(source_leader, target_leader) AS target",
    ).distinct()
