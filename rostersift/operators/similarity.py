"""An exact edit-distance join that avoids an all-pairs comparison.

Strings are compared only if they share a signature, which every pair within the distance is guaranteed to do.

* Segments (Li, Deng, Wang and Feng, 2011): k edits leave one of a string's k + 1 segments intact.
  This needs few signatures per string, but a frequent segment produces an oversized bucket.
* Deletions (Bocek, Hunt and Stiller, 2007): two strings within k edits become equal after deleting at
  most k characters from each. This needs many signatures, but only near-identical strings share one.

Segment signatures are used by default, with a fallback to deletion signatures for oversized buckets,
so the work per string is bounded regardless of how many strings are similar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    factorial,
    length,
    levenshtein,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rostersift.operators.skew import skew_join
from rostersift.workspace import materialize, materialize_with_metrics

# Approximate number of candidates that can be pruned for the cost of generating and shuffling one deletion signature.
CANDIDATES_PER_DELETION = 16

# One bit per character class, set if its count in the string is odd. A single edit flips at most two bits.
_PARITY_EXPR = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter))) AS parity"
_SUGGESTION_COLUMNS = ("suggestion", "suggested_rows", "edits")
_LONGER_TEXT_FIRST = "(length(left_text), left_text) > (length(right_text), right_text)"


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    max_edits: int,
    within: Sequence[str] = (),
    candidates_per_deletion: float = CANDIDATES_PER_DELETION,
) -> DataFrame:
    """Join strings that have an edit distance of 1 to ``max_edits`` and match on the ``within`` columns.

    Both inputs must contain distinct, non-null combinations of ``within`` and ``text``. If ``right`` is
    None, self-join ``left`` and return each pair once. The result has the ``within`` columns,
    ``left_text``, ``right_text`` and ``edits``.
    """
    is_self_join = right is None
    left, right = (
        df.selectExpr(*within, "text", _PARITY_EXPR)
        for df in (left, left if is_self_join else right)
    )
    probes = _probe_signatures(
        left, 0 if is_self_join else -max_edits, max_edits, within
    )
    candidates = _find_candidate_pairs(
        probes,
        _segment_signatures(right, max_edits, within),
        max_edits,
        within,
        candidates_per_deletion,
    )

    pair_filter = _LONGER_TEXT_FIRST if is_self_join else "left_text <> right_text"
    filtered = candidates.where(
        f"bit_count(left_parity ^ right_parity) <= {2 * max_edits} AND {pair_filter}"
    )
    edit_distance = levenshtein("left_text", "right_text", max_edits).alias("edits")
    return (
        filtered.select(*within, "left_text", "right_text", edit_distance)
        .where("edits > 0")
        .distinct()
    )


def find_more_frequent_neighbours(
    counts: DataFrame, max_edits: int, min_ratio: int, within: Sequence[str] = ()
) -> DataFrame:
    """Pair each string with all neighbours within ``max_edits`` that are at least ``min_ratio`` times as frequent.

    ``counts`` holds the ``row_count`` of each ``text``, per combination of the ``within`` columns.
    The result adds ``suggestion``, ``suggested_rows`` and ``edits``.
    """
    counts = materialize(counts.select(*within, "text", "row_count")).dropna()
    pairs = materialize(
        edit_distance_join(
            counts, counts.where(col("row_count") >= min_ratio), max_edits, within
        )
    )
    pairs = pairs.withColumnsRenamed({"left_text": "text", "right_text": "suggestion"})
    pairs = skew_join(pairs, counts, [*within, "text"])
    pairs = skew_join(
        pairs,
        counts.toDF(*within, "suggestion", "suggested_rows"),
        [*within, "suggestion"],
    )
    more_frequent = pairs.where(col("suggested_rows") >= col("row_count") * min_ratio)
    return more_frequent.select(*counts.columns, *_SUGGESTION_COLUMNS)


def select_best_suggestions(
    neighbours: DataFrame, nearest_first: bool = False
) -> DataFrame:
    """Select the most frequent suggestion per string from the output of `find_more_frequent_neighbours`.

    With ``nearest_first``, rank by edit distance before frequency. Ties are broken lexicographically.
    """
    sort_key = struct(
        *(["edits"] if nearest_first else []), -col("suggested_rows"), "suggestion"
    )
    group_columns = neighbours.drop(*_SUGGESTION_COLUMNS).columns
    best = neighbours.groupBy(*group_columns).agg(
        min_by(struct(*_SUGGESTION_COLUMNS), sort_key).alias("best")
    )
    return best.select(*group_columns, "best.*")


def _find_candidate_pairs(
    probes: DataFrame,
    segments: DataFrame,
    max_edits: int,
    within: Sequence[str],
    candidates_per_deletion: float,
) -> DataFrame:
    join_keys = ["signature", *within]
    deletions_per_text = F.pow(F.max(length("text")) + 1, max_edits) / factorial(
        lit(max_edits)
    )
    is_oversized = count("*") > deletions_per_text * candidates_per_deletion
    buckets = segments.groupBy("signature").agg(is_oversized.alias("crowded"))
    oversized_buckets, metrics = materialize_with_metrics(
        buckets.where("crowded").select("signature"), buckets=count("*")
    )
    if not metrics["buckets"]:
        return skew_join(*_prefix_join_columns(probes, segments), join_keys)

    def build_fallback_signatures(signatures: DataFrame) -> DataFrame:
        fallback_texts = (
            skew_join(signatures, oversized_buckets, ["signature"], "left_semi")
            .drop("signature")
            .distinct()
        )
        return _deletion_signatures(fallback_texts, max_edits, within)

    segment_pairs = skew_join(
        *_prefix_join_columns(
            probes, skew_join(segments, oversized_buckets, ["signature"], "left_anti")
        ),
        join_keys,
    )
    left, right = _prefix_join_columns(
        build_fallback_signatures(probes), build_fallback_signatures(segments)
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded deletions and could trigger a broadcast.
    return segment_pairs.unionByName(left.join(right.hint("merge"), join_keys))


def _prefix_join_columns(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    return [
        df.withColumnsRenamed({"text": f"{side}_text", "parity": f"{side}_parity"})
        for side, df in (("left", left), ("right", right))
    ]


def _segment_signatures(
    df: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    """Generate one signature for each of a string's ``max_edits + 1`` segments."""
    segments = df.selectExpr(
        "*",
        "length(text) AS length",
        "0 AS shift",
        f"explode(sequence(0, {max_edits})) AS part",
    )
    return _hash_segments(segments, max_edits, within)


def _probe_signatures(
    df: DataFrame, min_length_diff: int, max_edits: int, within: Sequence[str]
) -> DataFrame:
    """Generate a signature for each substring that could be an intact segment of a match ``growth`` characters shorter.

    At least one intact segment has no more edits than segments on either side of it, which
    bounds the offsets that need to be probed.
    """
    segments_after = f"({max_edits} - part)"
    shifts = f"sequence(greatest(-part, growth - {segments_after}), least(part, growth + {segments_after}))"
    segments = (
        df.selectExpr(
            "*", f"explode(sequence({min_length_diff}, {max_edits})) AS growth"
        )
        .selectExpr(
            "*",
            "length(text) - growth AS length",
            f"explode(sequence(0, {max_edits})) AS part",
        )
        .selectExpr("*", f"explode({shifts}) AS shift")
    )
    return _hash_segments(segments.where("length >= 0"), max_edits, within)


def _hash_segments(
    segments: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    start, end = (
        f"({index} * length DIV {max_edits + 1})" for index in ("part", "(part + 1)")
    )
    segment = expr(f"substring(text, {start} + shift + 1, {end} - {start})")
    return segments.select(
        *within,
        "text",
        "parity",
        xxhash64(*within, "length", "part", segment).alias("signature"),
    )


def _deletion_signatures(
    df: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    """Generate a signature for every variant of a string with up to ``max_edits`` characters deleted.

    Deletions are applied left to right, a position past the end is a no-op, and only the first
    character in a run of identical characters is eligible for deletion.
    """
    variants = df.selectExpr("*", "text AS variant", "1 AS earliest")
    for _ in range(max_edits):
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(earliest, length(variant) + 1)) AS position"
            )
            .where(
                "position = earliest OR substring(variant, position, 1) <> substring(variant, position - 1, 1)"
            )
            .selectExpr(
                *df.columns,
                "overlay(variant, '', position, 1) AS variant",
                "position AS earliest",
            )
        )
    return variants.select(*df.columns, xxhash64(*within, "variant").alias("signature"))
