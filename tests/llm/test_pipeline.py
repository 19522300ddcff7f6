"""Per-stage and end-to-end pipeline tests, using synthetic texts with injected defects and edge cases."""

from pathlib import Path

import pytest

import corpus_pipeline
from rostersift.llm.token_store import TokenStore
from rostersift.workspace import get_shared_folder
from tests.llm.support import write_tables, generate_words, with_conflicting_columns
from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_words("item", 30)


def make_document(doc_id, words, lang="en", source="src0"):
    text = None if words is None else " ".join(words)
    return doc_id, text, lang, source, None if text is None else len(text)


def make_low_quality_document(doc_id):
    """Build a symbol-heavy document for even IDs, or prose with placeholder toxic terms for odd IDs."""
    words = generate_words(doc_id, 60, 200)
    return make_document(
        doc_id,
        (
            [*words, "grr", "you", "grr"]
            if doc_id % 2
            else [f"{word}###" for word in words]
        ),
    )


CLEAN_DOCS = [
    make_document(doc_id, generate_words(doc_id, 60, 200)) for doc_id in range(100)
]
LOW_QUALITY_DOCS = [make_low_quality_document(doc_id) for doc_id in range(100, 200)]
DUPLICATE_TEXT_DOCS = [
    make_document(200, generate_words(0, 60, 200)),
    make_document(201, generate_words(1, 60, 200) + ["w7"]),
]
CONTAMINATED_DOCS = [make_document(202, generate_words(202, 60, 200) + BENCHMARK_ITEM)]
EMPTY_DOCS = [make_document(300, None, None, None), make_document(301, [])]
NULL_ID_DOCS = [make_document(None, generate_words(302, 60, 200))]
DUPLICATE_ID_DOCS = [make_document(303, generate_words(303, 60, 200), None, None)] * 2
LONG_DOCS = [make_document(304, generate_words(304, 100_000, 200), "de")]
ALL_DOCS = (
    CLEAN_DOCS
    + LOW_QUALITY_DOCS
    + DUPLICATE_TEXT_DOCS
    + CONTAMINATED_DOCS
    + EMPTY_DOCS
    + NULL_ID_DOCS
    + DUPLICATE_ID_DOCS
    + LONG_DOCS
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    labels = [(doc_id, 1, 0) for doc_id in range(80)] + [
        (doc_id, doc_id % 2, doc_id % 2) for doc_id in range(100, 180)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=make_df(spark, ALL_DOCS, DOCUMENT_SCHEMA),
        labels=make_df(spark, labels, "doc_id long, quality int, toxic int"),
        benchmark=make_df(
            spark, [(1, " ".join(BENCHMARK_ITEM))], "item_id long, text string"
        ),
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", LOW_QUALITY_DOCS + EMPTY_DOCS),
        ("near_duplicates", DUPLICATE_TEXT_DOCS + NULL_ID_DOCS + DUPLICATE_ID_DOCS[:1]),
        ("decontamination", CONTAMINATED_DOCS),
    ],
)
def test_filter_stage_drops_only_targeted_documents(spark, corpus_dir, name, dropped):
    docs_df = with_conflicting_columns(
        make_df(spark, ALL_DOCS, DOCUMENT_SCHEMA),
        "keep",
        "component_id",
        "contaminated",
        "ranked",
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(
        row[:5] for row in filtered_df.where("keep = 'extra'").collect()
    ) == to_multiset(ALL_DOCS) - to_multiset(dropped)


def test_mixing_downsamples_only_overrepresented_source(spark, corpus_dir):
    underrepresented_docs = [
        make_document(400, generate_words(400, 60), "fr", "src10"),
        *DUPLICATE_ID_DOCS,
        EMPTY_DOCS[0],
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, CLEAN_DOCS + NULL_ID_DOCS + underrepresented_docs, DOCUMENT_SCHEMA
        ),
        "epoch",
        "draw",
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, corpus_dir)
    sampled_docs = to_multiset(row[:5] for row in mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        to_multiset(underrepresented_docs)
        <= sampled_docs
        <= to_multiset(CLEAN_DOCS + NULL_ID_DOCS + underrepresented_docs)
    )
    # With 104 equal-length texts, the 80% token budget is reached partway through the 84th.
    assert sampled_docs.total() == 84 + 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), corpus_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_null_type_and_map_columns(spark, corpus_dir, name, stage):
    docs_df = spark.range(3).selectExpr(
        "int(id) doc_id", "NULL text", "NULL lang", "NULL source", "map(1, 2) notes"
    )
    assert len(stage(spark, docs_df, corpus_dir).collect()) == (
        0 if name in ("quality", "mixing") else 3
    )


def test_pipeline_writes_token_files_for_clean_documents_and_removes_intermediates(
    spark, corpus_dir, tmp_path
):
    existing_step_paths = set(Path(get_shared_folder(spark)).rglob("step-*"))
    output_rows = sorted(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    )
    assert [row.doc_id for row in output_rows] == [*range(100), 303, 304]
    assert [row.start for row in output_rows] == [
        0,
        *(row.start + row.n_tokens for row in output_rows[:-1]),
    ]
    assert TokenStore(spark, str(tmp_path)).documents().count() == len(output_rows)
    assert set(Path(get_shared_folder(spark)).rglob("step-*")) == existing_step_paths
