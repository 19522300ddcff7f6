"""Detect benchmark contamination in training documents using n-gram overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from rostersift.llm.positional_index import PositionalIndex, extract_terms
from rostersift.operators.skew import skew_join
from rostersift.workspace import frees_steps, materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_DOCUMENT_KEY = ["segment", "slot"]


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``(item_id, terms)`` n-grams of ``window`` words. Shorter items yield one row, empty items none."""
    tokenized_df = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).where(size("words") > 0)
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded_df = tokenized_df.withColumn("start", explode(start_positions))
    return exploded_df.select(
        "item_id", F.slice("words", col("start"), window).alias("terms")
    ).distinct()


@frees_steps
def measure_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    contaminated_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Search a ``(doc_id, text)`` corpus, or its index, for every n-gram in the ``(item_id, text)`` benchmark.

    A word covered by any match counts as a hit; a match may contain up to ``slop`` inserted words.
    Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``
    and ``contaminated``, which is true if ``n_hit`` is positive and at least ``contaminated_percent`` of ``n_words``.

    Each row is evaluated independently on its full text, even if its ID is null or duplicated. Null or empty text
    has no words and is never flagged, and an empty benchmark flags nothing. Duplicate items count once.
    Items with a null ID contribute hits but are omitted from ``item_ids``. Other columns are ignored.
    """
    index = (
        corpus if isinstance(corpus, PositionalIndex) else PositionalIndex.build(corpus)
    )
    ngrams_df = materialize(build_benchmark_windows(benchmark, window))
    # Deduplicate n-grams shared by multiple items so that each is searched for only once.
    phrases_df = materialize(
        ngrams_df.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items_df = materialize(
        skew_join(ngrams_df, phrases_df, ["terms"]).drop("terms")
    )
    matches_df = index.search(phrases_df, slop)

    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hit_counts_df = (
        matches_df.withColumn("hit", new_hit_count)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sum("hit").alias("n_hit"))
    )
    matched_items_df = skew_join(
        matches_df.select(*_DOCUMENT_KEY, "phrase_id").distinct(),
        phrase_items_df,
        ["phrase_id"],
    )
    item_ids_df = matched_items_df.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_hit = coalesce("n_hit", lit(0))
    doc_stats_df = (
        index.documents()
        .join(hit_counts_df, _DOCUMENT_KEY, "left")
        .join(item_ids_df, _DOCUMENT_KEY, "left")
    )
    return materialize(
        doc_stats_df.select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            (
                (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words"))
            ).alias("contaminated"),
        )
    )
