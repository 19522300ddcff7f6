"""Convert raw documents to token files: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last
only filter ``docs``, preserving its values and any extra columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from rostersift.llm import recipe
from rostersift.llm.decontamination import measure_contamination
from rostersift.llm.jaccard_join import link_similar
from rostersift.llm.mixing import mix
from rostersift.llm.tables import read_table
from rostersift.llm.words import word_count
from rostersift.operators.skew import anti_join_wide_rows, prefilter
from rostersift.session import build_session
from rostersift.workspace import frees_steps, materialize, release_intermediates

# Fraction of input words sampled into the mixture. Staying below 1 leaves room to rebalance towards the target weights.
MIXTURE_SIZE = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and zero-word documents, training on ``labels``. Each row is scored on its own text."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        recipe.grade_documents(packed_df, read_table(spark, sf_dir, "labels"))
        .where("keep")
        .select("row.*")
    )


@frees_steps
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. A document with no words is its own cluster.

    Rows that share an ID are deduplicated to the one whose text was compared. Rows with a null ID are dropped.
    """
    near_duplicate_ids = materialize(
        link_similar(docs, count_links=False)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    repeated_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
        .subtract(near_duplicate_ids)
    )
    packed_df = docs.select("doc_id", struct("*").alias("row")).where(
        "doc_id IS NOT NULL"
    )
    canonical_row = min_by(
        "row", struct(xxhash64(coalesce("row.text", lit(""))), to_json("row"))
    )
    deduplicated_df = (
        prefilter(packed_df, repeated_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(canonical_row)
        .join(repeated_ids, "doc_id")
    )
    return (
        anti_join_wide_rows(
            packed_df, near_duplicate_ids.union(repeated_ids), ["doc_id"]
        )
        .union(deduplicated_df)
        .select("row.*")
    )


@frees_steps
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` passages. Null and empty texts are kept.

    If a row is contaminated, all rows with the same ID are dropped, treating null IDs as equal.
    """
    report_df = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    join_key = array(col("doc_id").cast("long")).alias("key")
    contaminated_keys = materialize(
        report_df.where("contaminated").select(join_key).distinct()
    )
    return anti_join_wide_rows(
        docs.select(join_key, struct("*").alias("row")), contaminated_keys, ["key"]
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains, languages and sources without replacement. Null labels form their own groups."""
    packed_df = docs.select("doc_id", "lang", "source", struct("*").alias("row"))
    return mix(
        packed_df,
        recipe.build_target_mixture(MIXTURE_SIZE, max_epochs=1),
        word_count("row.text"),
    ).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` read back from them.

    Null or empty text encodes to just the end token. Rows with duplicate IDs are all written; null IDs are skipped.
    """
    return recipe.store_tokens(docs, output)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


@frees_steps
def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token files to ``output``, or to scratch space by default.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage's is written.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, sf_dir)
        docs = materialize(filtered_df)
        release_intermediates(filtered_df)
    return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline on a dataset directory and print the document and token counts."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    written_df = run(build_session("corpus-pipeline"), options.data_dir, options.output)
    written_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
