"""Tests for the named queries on the sample dataset."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostersift.llm import definitions, queries, recipe
from tests.llm.support import assert_matches_sql
from tests.support import to_multiset


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(Path(sample_dir, "documents.parquet")).to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "repeated_passages",
        "near_duplicate_documents",
        "exact_duplicates",
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    table_paths = {
        table: Path(sample_dir, f"{table}.parquet")
        for table in ("documents", "benchmark")
    }
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(definitions, name.upper()),
        **table_paths,
    )


def test_token_files_match_full_text_tokenization(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(
        str(recipe.resolve_tokenizer_path(recipe.ID_TOKENIZER))
    )
    offset = 0
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(queries.token_files(spark, sample_dir)) == to_multiset(expected)


def test_mixture_matches_domain_weights(spark, large_sample_dir):
    texts = pq.read_table(Path(large_sample_dir, "documents.parquet"))[
        "text"
    ].to_pylist()
    token_budget = 1.25 * sum(len(text.encode().split()) for text in texts)
    domain_col = recipe.build_target_mixture(size=1, max_epochs=1).levels[0].column
    shares_df = (
        queries.source_mixture(spark, large_sample_dir)
        .groupBy(domain_col)
        .agg(F.sum("n_tokens") / token_budget)
    )
    assert dict(shares_df.collect()) == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.01)


def test_every_document_has_token_count_and_grade(spark, sample_dir, sample_texts):
    counts_df = (
        queries.token_counts(spark, sample_dir)
        .where("n_tokens >= n_pre_tokens")
        .select("doc_id", "n_pre_tokens")
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(text.encode().split())) for doc_id, text in sample_texts.items()
    )
    graded_df = (
        queries.quality_grades(spark, sample_dir)
        .where("expected_grade BETWEEN 0 AND 2")
        .select("doc_id")
    )
    assert to_multiset(graded_df) == to_multiset(zip(sample_texts))
