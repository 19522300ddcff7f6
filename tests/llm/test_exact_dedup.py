"""Tests for digest index deduplication across batches, reruns and sessions. All texts are synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from rostersift.llm.exact_dedup import DigestIndex
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset, make_df, get_physical_plan


def test_dedup_keeps_highest_id_within_batch(spark, tmp_path, any_size):
    long_text = "x" * 2_000_000
    texts = [
        (1, "Same"),
        (2, "sAME"),
        (3, "same "),
        (4, None),
        (5, ""),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, long_text + "y"),
    ]
    docs_df = documents(spark, [*texts, *[(10, "twice")] * 2, (None, "same")])
    result_rows = (
        DigestIndex(spark, str(tmp_path))
        .admit(with_conflicting_columns(docs_df, "kept", "keep_id"))
        .collect()
    )
    assert to_multiset(row[:4] for row in result_rows) == to_multiset(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (4, 5, 2, False),
            (5, 5, 2, True),
            *[(10, 10, 2, True)] * 2,
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, 6, 7, 8, 9)]
    )
    assert {row.text_sha256 for row in result_rows if row.keep_id == 2} == {
        sha256(b"same").hexdigest()
    }


def test_incremental_batches_add_only_new_texts_and_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    DigestIndex(spark, path, buckets=5).admit(documents(spark, {1: "old", 2: "older"}))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path, buckets=7)
    for _ in range(2):
        result_df = index.admit(documents(spark, {3: "OLD", 4: "new", 5: "new"})).drop(
            "text_sha256"
        )
        assert to_multiset(result_df) == to_multiset(
            [(3, 1, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
        )
    assert index.admit(documents(spark, {})).collect() == []
    assert (index.buckets, sorted(row.keep_id for row in index.read().collect())) == (
        5,
        [1, 2, 5],
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 50):
        index.admit(
            documents(
                spark,
                {doc_id: f"text {doc_id}" for doc_id in range(start_id, start_id + 50)},
            )
        )
    for _ in range(2):
        compacted = index.compact_to(str(tmp_path / "copy"), buckets)

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "copy").rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert (
        to_multiset(compacted.read()) == to_multiset(index.read())
        and index.read().count() == 100
    )
    assert to_multiset(
        compacted.admit(documents(spark, {100: "TEXT 7", 101: "new"})).select("keep_id")
    ) == to_multiset([(7,), (101,)])


def test_anti_join_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.admit(documents(spark, {1: "known"}))
    plan = get_physical_plan(index.unseen(make_df(spark, [(b"1",)], "digest binary")))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
