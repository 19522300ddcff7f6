"""Mix data sources to target weights using hierarchical token budgets.

A token budget is allocated top-down through a hierarchy, such as domain, language and source. Each node
splits its budget among its children by weight. Budget that exceeds a child's capacity is redistributed to
its siblings, and to its ancestors' siblings only once those are all exhausted. Each leaf then samples its
documents, epoch by epoch, until its budget is filled, using a different seeded shuffle for each epoch.

Only narrow rows are aggregated, and no leaf is ever fully sorted, however large its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rostersift.llm.expressions import as_column
from rostersift.operators.ordered import sum_after, sum_before, with_running_aggregates
from rostersift.operators.skew import skew_join
from rostersift.workspace import frees_steps, materialize

# The sampling cutoff is narrowed down using sampling key prefixes of these bit lengths. Each pass sorts at most
# 128 totals per leaf, and only the documents in one of the 16,384 key ranges are sorted at the end.
_LEADING_BITS = (7, 14)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that labels its nodes, and each label's weight among its siblings."""

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight_of(self, label: Column) -> Column:
        """Return the label's weight, or ``default`` if the label is null or not in ``weights``."""
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return coalesce(
            try_element_at(weight_map.cast("map<string,double>"), label),
            lit(float(self.default)),
        )


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: the hierarchy levels, from the top down, and the token budget.

    The budget is ``tokens`` if set, otherwise ``size`` times the corpus token count. No document is sampled
    more than ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    size: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.size, self.tokens or 0) < 0
        ):
            raise ValueError(
                "A mixture needs a level, an epoch, and a budget that is not negative."
            )


@frees_steps
def mix(
    docs: DataFrame, mixture: Mixture, tokens: Column | str = "n_tokens"
) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` in which it is sampled; ``tokens`` gives its token count.

    A document is included in full if it starts within its leaf's budget, so a leaf overshoots by less than one
    document. If the budget exceeds the total capacity, everything is sampled ``max_epochs`` times. Sorting
    by ``epoch`` and ``draw`` gives the shuffled order, which depends only on the seed and on ``doc_id``.

    Null is treated as a distinct label. A null or negative token count is treated as 0, and a leaf with no tokens
    or zero weight yields no rows. Rows of a leaf with the same id, including null, tie and are sampled together.
    Existing ``epoch`` and ``draw`` columns are overwritten; all others are kept. Empty input gives an empty result.
    """
    leaf_path = array(
        *(as_column(level.column).cast("string") for level in mixture.levels)
    ).alias("path")
    token_count = greatest(as_column(tokens).cast("long"), lit(0))
    doc_lengths = materialize(
        docs.select(leaf_path, "doc_id", token_count.alias("tokens"))
    )
    budgets = leaf_budgets(
        doc_lengths.groupBy("path").agg(F.sum("tokens").alias("tokens")), mixture
    )
    quotas = budgets.selectExpr(
        "path", "budget DIV tokens AS whole_epochs", "budget % tokens AS rest"
    )
    plan = materialize(
        quotas.join(
            _find_sampling_cutoffs(doc_lengths, quotas, mixture.seed), "path", "left"
        )
    )

    docs_with_plan = skew_join(
        docs.select(leaf_path, "doc_id", struct("*").alias("row")), plan, ["path"]
    )
    in_partial_epoch = coalesce(
        _sampling_key(mixture.seed, "whole_epochs") <= col("last_draw"), lit(False)
    )
    docs_with_epochs = docs_with_plan.withColumn(
        "epochs", col("whole_epochs") + in_partial_epoch.cast("long")
    ).where("epochs > 0")
    sampled = docs_with_epochs.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("draw", _sampling_key(mixture.seed, "epoch"))
    )
    return sampled.select(row.alias("row")).select("row.*")


@frees_steps
def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` to each ``(path, tokens)`` leaf with nonzero tokens and weight; ``path`` lists its labels.

    Budgets are rounded down at each level, so their sum can fall short of the total by one token per node.
    """
    weights = [
        level.weight_of(col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    capacity = when(
        least(lit(1), *weights) > 0, col("tokens") * mixture.max_epochs
    ).otherwise(0)
    leaves = materialize(leaves.withColumn("capacity", capacity))
    total_budget = (
        F.round(F.sum("tokens") * mixture.size)
        if mixture.tokens is None
        else lit(mixture.tokens)
    )
    nodes = leaves.groupBy(_ancestor_path(0).alias("path")).agg(
        total_budget.cast("long").alias("budget")
    )

    for depth, weight in enumerate(weights):
        subtrees = leaves.where("capacity > 0").groupBy(
            _ancestor_path(depth + 1).alias("path")
        )
        children = subtrees.agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", weight
        )
        nodes = _allocate_budget(
            materialize(nodes.toDF("parent", "budget")),
            children.withColumn("parent", _ancestor_path(depth)),
        )
    return materialize(leaves.join(nodes, "path").drop("capacity"))


def _ancestor_path(depth: int) -> Column:
    return F.slice("path", 1, depth)


def _allocate_budget(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: each child gets ``rate * weight`` tokens, capped at its capacity.

    Children saturate in order of capacity per unit of weight. For each child, assuming that exactly the
    preceding children are saturated gives a lower bound on the rate that uses up the budget. The bound is
    tight for one child, so the maximum is the true rate.
    """
    children = materialize(children.withColumn("dry_at", expr("capacity / weight")))
    running_sums = {
        "spent": sum_before(col("capacity")),
        "later": sum_after(col("weight")),
    }
    ranked = with_running_aggregates(
        children, ["parent"], ["dry_at", "path"], **running_sums
    )
    rate = expr("(budget - coalesce(spent, 0)) / (weight + coalesce(later, 0))")
    rates = materialize(
        skew_join(ranked, parents, ["parent"])
        .groupBy("parent")
        .agg(F.max(rate).alias("rate"))
    )
    # The epsilon stops floating-point error from flooring a whole number to the integer below it.
    budget = least("capacity", floor(col("rate") * col("weight") + 1e-6))
    return skew_join(children, rates, ["parent"]).select("path", budget.alias("budget"))


def _sampling_key(seed: int, epoch_col: str) -> Column:
    """Return the seeded hash that determines a document's sort order within an epoch."""
    return xxhash64(lit(seed), epoch_col, "doc_id")


def _find_sampling_cutoffs(
    doc_lengths: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the cutoff ``last_draw`` for each leaf with a partial epoch.

    The cutoff is the sampling key of the last document that starts within the remaining budget, ``rest``.
    """
    candidates = skew_join(doc_lengths, quotas.where("rest > 0"), ["path"]).withColumn(
        "draw", _sampling_key(seed, "whole_epochs")
    )
    for bits in _LEADING_BITS:
        candidates = candidates.withColumn("range", shiftright("draw", 64 - bits))
        totals = candidates.groupBy("path", "range", "rest").agg(
            F.sum("tokens").alias("tokens")
        )
        tokens_before = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("range")
        ) - col("tokens")
        cutoff_ranges = totals.withColumn("rest", col("rest") - tokens_before).where(
            "rest > 0 AND rest <= tokens"
        )
        candidates = materialize(
            skew_join(
                candidates.drop("rest"),
                materialize(cutoff_ranges.drop("tokens")),
                ["path", "range"],
            )
        )

    running_totals = candidates.withColumn(
        "through", F.sum("tokens").over(Window.partitionBy("path").orderBy("draw"))
    )
    return (
        running_totals.where("through >= rest")
        .groupBy("path")
        .agg(F.min("draw").alias("last_draw"))
    )
