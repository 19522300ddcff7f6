"""Queries that run each corpus operator with production settings on a full table in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from rostersift.llm import recipe
from rostersift.llm.decontamination import measure_contamination
from rostersift.llm.exact_dedup import DigestIndex
from rostersift.llm.html_extraction import extract_main_text
from rostersift.llm.jaccard_join import link_similar
from rostersift.llm.mixing import mix
from rostersift.llm.substring_dedup import remove_repeats
from rostersift.llm.tables import read_table
from rostersift.llm.token_counts import UnigramModel, count_tokens
from rostersift.llm.words import word_count
from rostersift.workspace import materialize, allocate_scratch_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and flag contaminated documents."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    return recipe.store_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.75 on five-word shingles, and count each document's matches."""
    return link_similar(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.25 times the corpus word count according to the target weights, using each document at most twice."""
    docs = read_table(spark, data_dir, "documents")
    doc_lengths = materialize(
        docs.select("doc_id", "lang", "source", word_count("text").alias("n_tokens"))
    )
    return mix(doc_lengths, recipe.build_target_mixture(size=1.25, max_epochs=2))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using a unigram model built from a public vocabulary."""
    model = UnigramModel.from_sentencepiece(
        recipe.resolve_tokenizer_path(recipe.COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "lang", "source", "n_pre_tokens", "n_tokens")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document on a scale of 0 (toxic), 1 (junk) and 2 (clean), and flag the ones to keep."""
    graded = recipe.grade_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Deduplicate documents by text, dropping texts already in the digest index at ``index`` (default: a new index)."""
    index_dir = index or allocate_scratch_folder(spark, "digests", is_output=True)
    return DigestIndex(spark, index_dir).admit(read_table(spark, data_dir, "documents"))
