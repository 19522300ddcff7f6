"""Traverse parent-child hierarchies of any depth using pointer jumping.

Every function takes ``links``: one row per ``node``, with its ``parent``. A parent may be null or refer
to a missing node, and links may form cycles. Each pass at least doubles the distance covered, so a path
of a million nodes takes at most twenty passes, and no pass materializes more than one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from rostersift.operators.ordered import max_before, with_running_aggregates
from rostersift.operators.skew import fits_broadcast, skew_join
from rostersift.workspace import (
    frees_steps,
    materialize,
    materialize_with_metrics,
    release_intermediates,
)


def _jumps_per_pass(lookup_df: DataFrame) -> int:
    """Return 3 jumps if the lookup table can be broadcast, since those joins need no shuffle, and 1 otherwise."""
    return 3 if fits_broadcast(lookup_df) else 1


def _join_parent_row(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join each row to its ``parent`` row in ``lookup_df``, added as the struct column ``above``."""
    parents = lookup_df.select(col("node").alias("parent"), struct("*").alias("above"))
    return skew_join(df, parents, ["parent"], how)


def _filter_parent_nodes(df: DataFrame) -> DataFrame:
    """Keep only nodes that are referenced as a ``parent``."""
    return df.join(
        df.select(col("parent").alias("node")).distinct(), "node", "left_semi"
    )


@frees_steps
def line_ends(links: DataFrame) -> DataFrame:
    """Return each node's root (``last``), its ``depth`` below that root, and the root's parent (``last_parent``).

    ``last_parent`` is null or refers to a missing node. All three columns are null if the path enters a cycle.
    """
    initial_paths = links.selectExpr(
        "node", "node AS last", "0L AS depth", "parent", "parent IS NULL AS ended"
    )
    is_resolved = col("ended")

    # Most nodes are leaves and no path passes through them, so defer them to the final join.
    active_paths = _filter_parent_nodes(initial_paths)
    known_paths, resolved_dfs = initial_paths, []
    while True:
        for _ in range(_jumps_per_pass(known_paths)):
            active_paths = _extend_paths(active_paths, known_paths)
        paths, metrics = materialize_with_metrics(
            active_paths, ended=count_if(is_resolved), walking=count_if(~is_resolved)
        )
        known_paths = reduce(DataFrame.unionByName, resolved_dfs, paths)
        # Each pass resolves the shortest remaining acyclic path, so if none was resolved, only cyclic paths remain.
        if not metrics["ended"] or not metrics["walking"]:
            break
        resolved_dfs.append(paths.where(is_resolved))
        active_paths = paths.where(~is_resolved)

    return _extend_paths(initial_paths, known_paths).selectExpr(
        "node",
        "IF(ended, last, NULL) AS last",
        "IF(ended, depth, NULL) AS depth",
        "IF(ended, parent, NULL) AS last_parent",
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its current ``parent``."""
    return _join_parent_row(paths, known_paths, "left").selectExpr(
        "node",
        "coalesce(above.last, last) AS last",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "IF(above IS NULL, parent, above.parent) AS parent",
        "coalesce(above.ended, true) AS ended",
    )


@frees_steps
def loop_members(links: DataFrame) -> DataFrame:
    """Return nodes on a cycle, with the cycle's smallest node (``loop``) and the distance to it (``steps``).

    Each candidate tracks its ancestor ``stride`` steps up, as ``parent``, and the smallest node on that path.
    A candidate is pruned once its path ends or no node references it. When a pass prunes nothing and finds
    no smaller node, the links form a permutation of the remaining nodes, so all of them are on a cycle.
    """
    candidates = links.selectExpr("node", "parent", "node AS loop", "0L AS steps")
    previous_count, stride = None, 1
    while True:
        n_jumps = _jumps_per_pass(candidates)
        next_candidates = _filter_parent_nodes(candidates)
        for jump in range(1, n_jumps + 1):
            next_candidates = _join_parent_row(
                next_candidates, candidates, "inner"
            ).selectExpr(
                "node",
                "above.parent AS parent",
                "least(loop, above.loop) AS loop",
                f"IF(above.loop < loop, {jump * stride}L + above.steps, steps) AS steps",
            )
        updated_count = count_if(col("steps") >= stride)
        candidates, metrics = materialize_with_metrics(
            next_candidates, nodes=count("*"), improved=updated_count
        )
        release_intermediates(next_candidates)
        if not metrics["nodes"] or (
            metrics["nodes"] == previous_count and not metrics["improved"]
        ):
            return candidates.drop("parent")
        previous_count = metrics["nodes"]
        stride = stride * (n_jumps + 1)


@frees_steps
def descendant_totals(links: DataFrame, amounts: Sequence[str] = ()) -> DataFrame:
    """Return ``children``, ``descendants``, ``levels`` and descendant sums for each node that has descendants.

    ``amounts`` lists the non-null numeric columns of ``links`` to sum. A node is never its own descendant,
    even on a cycle, and ``levels`` is the maximum shortest-path distance from any descendant to the node.
    """
    sum_columns = ["descendants", *amounts]
    nodes = links.withColumn("descendants", lit(1).cast("bigint"))
    members = loop_members(links)
    tree_totals = _tree_totals(nodes.join(members, "node", "left"), sum_columns)
    cycle_totals = _cycle_totals(members.join(nodes, "node"), tree_totals, sum_columns)
    return tree_totals.join(members, "node", "left_anti").unionByName(
        cycle_totals.where(col("descendants") > 0)
    )


def _tree_totals(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Compute descendant totals for the forest that remains after removing cycle edges.

    Each parent starts with its children's totals. Once every node covers ``stride`` levels, its totals
    propagate to ancestors at multiples of that distance; each jump extends their coverage by one stride.
    """
    nodes = nodes.withColumn("parent", when(col("loop").isNull(), col("parent")))
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    merge_exprs = [
        F.sum("children").alias("children"),
        F.max("levels").alias("levels"),
        *sum_exprs,
    ]

    child_totals = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children"), *sum_exprs
    )
    partial_totals = child_totals.withColumn("levels", lit(1).cast("bigint")).join(
        nodes.select("node", "parent"), "node"
    )
    resolved_dfs, stride = [], 1
    while True:
        state, metrics = materialize_with_metrics(
            partial_totals, climbing=count("parent")
        )
        resolved_dfs.append(state.where("parent IS NULL"))
        if not metrics["climbing"]:
            break
        active_nodes = state.where("parent IS NOT NULL")
        n_jumps = _jumps_per_pass(active_nodes)
        contributions = _expand_to_ancestors(active_nodes, n_jumps).selectExpr(
            "node",
            "IF(jump = 0, parent, NULL) AS parent",
            "IF(jump = 0, children, 0) AS children",
            f"levels + jump * {stride}L AS levels",
            *sum_columns,
        )
        partial_totals = contributions.groupBy("node").agg(
            F.max("parent").alias("parent"), *merge_exprs
        )
        stride *= n_jumps + 1
    # Parents missing from the input also receive totals, but their child count is zero, so the filter drops them.
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .groupBy("node")
        .agg(*merge_exprs)
        .where("children > 0")
    )


def _expand_to_ancestors(df: DataFrame, n_jumps: int) -> DataFrame:
    """Emit each row for the ``node`` at every ``jump`` from 0 to ``n_jumps``; ``parent`` is one jump past the last."""
    links = df.select("node", "parent")
    df = df.withColumn("path", array("node"))
    for _ in range(n_jumps):
        updates = {
            "path": array_append("path", col("parent")),
            "parent": col("above.parent"),
        }
        df = _join_parent_row(df, links, "left").withColumns(updates).drop("above")
    return (
        df.drop("node")
        .selectExpr("*", "posexplode(path) AS (jump, node)")
        .where("node IS NOT NULL")
    )


def _cycle_totals(
    members: DataFrame, tree_totals: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Compute each cycle member's totals over its cycle and all attached subtrees, excluding the member itself."""
    subtrees = tree_totals.select("node", struct("*").alias("tree"))
    members = materialize(
        members.join(subtrees, "node", "left").withColumn(
            "reach", expr("steps + coalesce(tree.levels, 0)")
        )
    )
    cycle_totals = members.groupBy("loop").agg(
        struct(
            count("*").alias("length"),
            F.max("reach").alias("reach"),
            *(
                F.sum(col(name) + coalesce(col("tree")[name], lit(0))).alias(name)
                for name in sum_columns
            ),
        ).alias("whole")
    )
    # Paths from members closer to the cycle's smallest node must wrap around the cycle to reach the current member.
    with_reach = with_running_aggregates(
        members, ["loop"], ["steps"], nearer_reach=max_before(col("reach"))
    )
    return skew_join(with_reach, cycle_totals, ["loop"]).select(
        "node",
        expr("coalesce(tree.children, 0) + IF(whole.length > 1, 1, 0) AS children"),
        expr("greatest(whole.reach, nearer_reach + whole.length) - steps AS levels"),
        *((col("whole")[name] - col(name)).alias(name) for name in sum_columns),
    )
