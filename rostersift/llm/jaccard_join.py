"""Exact Jaccard similarity self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li, 2018).

1. Deduplicate identical sets, and prune sets that have too many unique shingles to match any other set.
2. Sort shingles by ascending frequency. Two similar sets must share ``c`` shingles in their prefixes, or
   *signatures*, which reduces the problem to an overlap join.
3. Generate candidates. *Light* sets, with short signatures, are joined on their subsets of ``c`` shingles.
   *Heavy* sets scan the inverted lists of their shingles. The size boundary is chosen to minimize the row count.
4. Verify the candidates exactly.

Inverted lists and subsets point to *cells*, size-bounded buckets of related sets. Each pair of cells is verified
with one matrix product that yields link counts and a spanning forest. This spreads a large family of
near-duplicates over many tasks without materializing its pairs as rows. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from math import factorial, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rostersift.llm.arrays import combine, lengths_to_offsets, to_lists
from rostersift.llm.expressions import select_texts_with_id
from rostersift.llm.words import (
    WHITESPACE_SPLIT_LOWER,
    map_batches,
    split_words,
    slice_text_batches,
)
from rostersift.operators.components import connected_components
from rostersift.operators.skew import many_to_many_join, prefilter, skew_join
from rostersift.workspace import frees_steps, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SUBSET_SIZE = 2
# Target shingles per cell. Each set counts as at least _LEAST_LOAD, which also bounds the number of sets per cell.
CELL_SHINGLES = 2**16
_LEAST_LOAD = 128
# For families of up to this many cells, comparing all members directly is cheaper than pre-clustering them.
_FEW_CELLS = 16

# A set is pruned once more than 1 - threshold of its shingles are known to be unique. Sampling somewhat more than
# that fraction is enough to prune typical documents; the rest go on to the full comparison.
_PROBE_MARGIN = 1.4
_COLUMNS_AT_ONCE = 4096
_SETS = "doc_id long, version long, digest binary, size long, shingles array<long>"


@frees_steps
def link_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    subset_size: int = SUBSET_SIZE,
    boundary: int | None = None,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Link the ``(doc_id, text)`` rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than ``shingle_words`` is one shingle.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``n_links`` for each document. The last three arguments only affect performance; ``boundary`` overrides the
    maximum signature length of a light set.

    Counting links takes quadratic time in a family of distinct near-duplicates. If ``count_links`` is false,
    ``n_links`` is omitted, and documents already known to be connected are not compared any further.

    Texts are never truncated. A null or empty text has no shingles and no links. Rows are deduplicated by
    id, keeping the text with the lowest hash, and rows with a null id are dropped. Other columns are
    ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, subset_size) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and shingles and subsets cannot be empty."
        )
    share = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts_with_id(docs).withColumn("version", xxhash64("text"))

    doc_digests = _prefilter_documents(texts, shingle_words, share)
    classes = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        min_by("version", "doc_id").alias("version"),
        F.min("size").alias("size"),
        count("*").alias("copies"),
        bool_and("may_link").alias("may_link"),
    )
    classes = materialize(classes.where("size > 0 AND (may_link OR copies > 1)"))

    sets = _keep_shared_shingles(texts, classes.where("may_link"), shingle_words, share)
    sets = _assign_cells(
        sets if count_links else _assign_groups(sets, share, cell_shingles),
        cell_shingles,
    )
    verified = _verify(
        find_candidate_cell_pairs(sets, subset_size, boundary), sets, share
    )
    edges = verified.select("set_id", "root").union(
        sets.select("set_id", "group").dropna()
    )
    components = connected_components(edges.toDF("source", "target"))
    link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))

    labelled = classes.join(link_counts, "set_id", "left").join(
        components, col("set_id") == col("node"), "left"
    )
    labels = labelled.selectExpr(
        "digest",
        "coalesce(component, set_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return skew_join(doc_digests, materialize(labels), ["digest"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def _min_overlap(share: Fraction) -> Column:
    """Return the minimum overlap a set of ``size`` shingles needs to reach the Jaccard threshold ``share``."""
    return expr(
        f"(size * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], width: int, listed: float = 1
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set digest and size, plus its shingles in the lowest ``listed`` fraction of the hash range."""
    max_hash = np.uint64(min(int(listed * 2**64), 2**64 - 1))
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], WHITESPACE_SPLIT_LOWER)
        word_hashes = words.hashes()
        shingle_hashes = reduce(
            lambda acc, shift: combine(acc[:-1], word_hashes[shift:]),
            range(1, width),
            word_hashes,
        )
        sets = []
        for start, end in pairwise(words.firsts.tolist()):
            if end - start >= width:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
            else:
                sets.append(
                    reduce(combine, word_hashes[start:end, None])
                    if end > start
                    else word_hashes[:0]
                )
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": [len(shingles) for shingles in sets],
                "shingles": to_lists(
                    np.concatenate(samples).view(np.int64),
                    lengths_to_offsets(list(map(len, samples))),
                ),
            }
        )


@frees_steps
def _prefilter_documents(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Return each document's set ``digest`` and ``size``; ``may_link`` is false if it provably has no match."""
    sampled = materialize(
        map_batches(
            texts,
            partial(_compute_shingles, width=width, listed=_PROBE_MARGIN * (1 - share)),
            _SETS,
        )
    )
    postings = sampled.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        frequencies.where("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )

    deduplicated = sampled.groupBy("doc_id").agg(
        F.min(struct("version", "digest", "size")).alias("chosen"),
        count("*").alias("rows"),
    )
    doc_stats = deduplicated.select("doc_id", "rows", "chosen.*").join(
        unique_counts, "doc_id", "left"
    )
    # The unique-shingle count of a duplicate id spans several texts, so it cannot be used for pruning.
    may_link = (col("rows") > 1) | (
        expr("size - coalesce(own, 0)") >= _min_overlap(share)
    )
    return materialize(
        doc_stats.select(
            "doc_id", "version", "digest", "size", may_link.alias("may_link")
        )
    )


@frees_steps
def _keep_shared_shingles(
    texts: DataFrame, classes: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Filter each set to the ``shingles`` that also occur in other sets, rarest first, and assign its ``family``."""
    representatives = classes.select(col("set_id").alias("doc_id"), "version")
    join_keys = representatives.columns
    selected = (
        prefilter(texts, representatives, ["doc_id"])
        .join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    full_sets = materialize(
        map_batches(selected, partial(_compute_shingles, width=width), _SETS)
    )
    postings = full_sets.select(
        col("doc_id").alias("set_id"), explode("shingles").alias("shingle")
    )
    frequencies = materialize(postings.groupBy("shingle").count().where("count > 1"))

    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = (
        skew_join(postings, frequencies, ["shingle"])
        .groupBy("set_id")
        .agg(by_frequency.alias("shingles"))
    )
    sets = shared.join(
        classes.select("set_id", "size", "copies", _min_overlap(share).alias("needed")),
        "set_id",
    )
    # Similar sets usually have the same minimum hash, which keeps near-duplicates in a small number of cells.
    cluster_columns = {"family": array_min("shingles"), "group": lit(None).cast("long")}
    return materialize(
        sets.where("size(shingles) >= needed").withColumns(cluster_columns)
    )


def _assign_cells(sets: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each family into ``cells`` buckets; add each set's ``cell`` and its family's ``first_cell``."""
    load = F.sum(greatest(size("shingles"), lit(_LEAST_LOAD)))
    cell_counts = materialize(
        sets.groupBy("family")
        .agg(ceil(load / cell_size).alias("cells"))
        .where("cells > 1")
    )
    buckets = {
        "cell": pmod(xxhash64("set_id"), coalesce("cells", lit(1))),
        "first_cell": expr("0L"),
    }
    joined = skew_join(sets, cell_counts, ["family"], "left")
    return joined.withColumns(
        {name: xxhash64("family", bucket) for name, bucket in buckets.items()}
    )


@frees_steps
def _assign_groups(sets: DataFrame, share: Fraction, cell_size: int) -> DataFrame:
    """Pre-cluster large families by comparing each cell with the family's first cell.

    Each resulting connected component becomes a ``group`` and a separate family.
    """
    large_families = _assign_cells(sets, cell_size).where(col("cells") > _FEW_CELLS)
    if large_families.isEmpty():
        return sets
    verified = _verify(
        large_families.selectExpr("first_cell AS left", "cell AS right").distinct(),
        large_families,
        share,
    )
    groups = connected_components(
        verified.selectExpr("set_id AS source", "root AS target")
    )
    grouped = sets.drop("group").join(
        groups.selectExpr("node AS set_id", "component AS group"), "set_id", "left"
    )
    return materialize(grouped.withColumn("family", coalesce("group", "family")))


def find_candidate_cell_pairs(
    sets: DataFrame, subset_size: int, boundary: int | None = None
) -> DataFrame:
    """Return the distinct ``(left, right)`` cell pairs that contain two sets with enough signature overlap."""
    signature = F.slice(
        "shingles", 1, (size("shingles") - col("needed") + subset_size).cast("int")
    )
    # A tiny set can match another without sharing a full subset, so it always scans the inverted lists.
    signatures = sets.select(
        "cell",
        "group",
        signature.alias("signature"),
        (col("needed") < subset_size).alias("tiny"),
    )
    signatures = signatures.withColumn("length", size("signature"))
    postings = signatures.withColumn("key", explode("signature")).groupBy(
        "key", "cell", "group"
    )
    inverted_lists = materialize(
        postings.agg(
            count("*").alias("sets"),
            F.max("length").alias("length"),
            bool_or("tiny").alias("tiny"),
        )
    )
    if boundary is None:
        boundary = find_optimal_boundary(signatures, inverted_lists, subset_size)

    subsets = materialize(
        _count_subsets(signatures.where(col("length") <= boundary), subset_size)
    )
    scan_entries = inverted_lists.where(col("tiny") | (col("length") > boundary))
    probes = scan_entries.selectExpr(
        "key", "cell AS prober", "group", f"IF(tiny, {subset_size}, 1) AS overlap"
    ).union(subsets.select("key", "cell", "group", lit(subset_size)))
    matches = _join_probes(
        probes,
        inverted_lists.select(subsets.columns)
        .union(subsets)
        .withColumnRenamed("group", "other_group"),
    )
    overlaps = matches.where("prober <> cell OR sets > 1").groupBy(
        least("prober", "cell").alias("left"), greatest("prober", "cell").alias("right")
    )
    return (
        overlaps.agg(F.sum("overlap").alias("overlap"))
        .where(col("overlap") >= subset_size)
        .drop("overlap")
    )


def _join_probes(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join probes to index entries on ``key``. Each group probes once per key, so no intra-group pairs are built."""
    ungrouped_matches = many_to_many_join(
        probes.where("group IS NULL"), entries, ["key"]
    )
    grouped_probes = probes.dropna()
    if grouped_probes.isEmpty():
        return ungrouped_matches
    group_matches = many_to_many_join(
        entries, grouped_probes.select("key", "group").distinct(), ["key"]
    )
    cross_group_matches = group_matches.where("group IS DISTINCT FROM other_group")
    return ungrouped_matches.unionByName(
        many_to_many_join(grouped_probes, cross_group_matches, ["key", "group"])
    )


def find_optimal_boundary(
    signatures: DataFrame, inverted_lists: DataFrame, subset_size: int
) -> int:
    """Return the signature ``length`` boundary that minimizes the number of intermediate rows.

    Sets up to the boundary enumerate subsets; longer ones scan the inverted lists.
    Lengths are rounded up into four buckets per doubling, so at most 128 rows are collected to the driver.
    """
    length = col("length").cast("double")
    subset_count = prod(
        greatest(length - i, lit(0)) for i in range(subset_size)
    ) / factorial(subset_size)
    list_sizes = materialize(inverted_lists.groupBy("key").count().where("count > 1"))
    scans = skew_join(
        inverted_lists.select("key", "length"), list_sizes, ["key"], "left"
    )
    costs = signatures.select("length", subset_count.alias("extra")).union(
        scans.selectExpr("length", "-nvl(count, 1)")
    )
    length_bucket = floor(F.pow(lit(2), ceil(4 * log2("length")) / 4))

    best_boundary, min_cost, total_cost = 0, 0, 0
    for boundary, cost_delta in sorted(
        costs.groupBy(length_bucket).agg(F.sum("extra")).collect()
    ):
        total_cost += cost_delta
        if total_cost <= min_cost:
            best_boundary, min_cost = boundary, total_cost
    return best_boundary


def _count_subsets(signatures: DataFrame, subset_size: int) -> DataFrame:
    """Enumerate the subsets of each signature and count the ``sets`` per subset hash (``key``) and ``cell``."""
    subsets = signatures.select(
        "cell", "group", lit(0).alias("key"), col("signature").alias("rest")
    )
    for _ in range(subset_size):
        subsets = subsets.select("*", posexplode("rest")).selectExpr(
            "cell",
            "group",
            "xxhash64(key, col) AS key",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
    return subsets.groupBy("key", "cell", "group").agg(count("*").alias("sets"))


@frees_steps
def _verify(candidates: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Verify candidate cell pairs; return each linked set's ``links`` count and component ``root`` within each pair."""
    cells = materialize(
        sets.groupBy("cell").agg(
            collect_list(struct("set_id", "size", "copies", "shingles"))
        )
    )
    pairs = candidates.join(cells.toDF("left", "left_sets"), "left").join(
        cells.toDF("right", "right_sets"), "right"
    )
    return materialize(
        map_batches(
            pairs,
            partial(_compare_cell_pairs, share=share),
            "set_id long, root long, links long",
        )
    )


def _compare_cell_pairs(
    batches: Iterable[pa.RecordBatch], share: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["left_sets"], batch["right_sets"], strict=True)
        results = [
            _find_links(left.values, right.values, share) for left, right in pairs
        ]
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["set_id", "root", "links"]
        )


def _find_links(
    left: pa.StructArray, right: pa.StructArray, share: Fraction
) -> np.ndarray:
    """Compare the sets of two cells, or of one cell with itself; return three rows: ids, roots and link counts."""
    (left_ids, left_sizes, left_copies), (right_ids, right_sizes, right_copies) = (
        [cell.field(name).to_numpy() for name in ("set_id", "size", "copies")]
        for cell in (left, right)
    )
    overlaps = _intersection_sizes(left.field("shingles"), right.field("shingles"))
    is_similar = (
        overlaps * share.denominator
        >= (left_sizes[:, None] + right_sizes - overlaps) * share.numerator
    )
    # When a cell is compared with itself, each set appears on both sides and its root must propagate between them.
    adjacency = is_similar | (left_ids[:, None] == right_ids)
    is_similar &= left_ids[:, None] != right_ids

    left_roots, right_roots = left_ids, right_ids
    while True:
        left_roots = np.minimum(
            left_roots,
            np.where(adjacency, right_roots, left_roots[:, None]).min(axis=1),
        )
        new_right_roots = np.minimum(
            right_roots,
            np.where(adjacency, left_roots[:, None], right_roots).min(axis=0),
        )
        if (new_right_roots == right_roots).all():
            break
        right_roots = new_right_roots

    result = np.array([left_ids, left_roots, is_similar @ right_copies])
    if left_ids.min() != right_ids.min():
        result = np.hstack([result, [right_ids, right_roots, left_copies @ is_similar]])
    return result[:, result[2] > 0]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets as a product of indicator matrices."""
    all_sets = pa.concat_arrays([left, right])
    rows = np.repeat(np.arange(len(all_sets)), all_sets.value_lengths().to_numpy())
    columns = all_sets.flatten().dictionary_encode().indices.to_numpy()
    # Dictionary encoding numbers shingles by first appearance, so those of the left sets have the lowest indices.
    width = columns[rows < len(left)].max() + 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, width)
        in_block = (columns >= start) & (columns < end)
        indicators = np.zeros((len(all_sets), end - start), np.float32)
        indicators[rows[in_block], columns[in_block] - start] = 1
        overlaps += (indicators[: len(left)] @ indicators[len(left) :].T).astype(
            np.int64
        )
    return overlaps
