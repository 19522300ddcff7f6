"""Tests for folder-backed tables: atomic writes, and upserts and deletes by key."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from rostersift.sources.files import escape_glob
from rostersift.sources.tables import FolderTable
from tests.support import to_multiset, make_df, session_settings

SCHEMA = "id int, note string"


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, tmp_path / "odd [name] *", max_patches=2)


def test_reading_missing_table_raises_unless_schema_is_given(spark, table):
    assert not table.exists()
    assert FolderTable(spark, table.path, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    for size in range(3, 8):
        table.replace(spark.range(size))
        assert (table.published().number, table.count()) == (size - 1, size)
    assert snapshot_df.count() == table.read(table.version(1)).count() == 2


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert table.count() == 3


def test_second_concurrent_writer_fails_to_publish(spark, table):
    first = table.stage(spark.range(1))
    second = table.stage(spark.range(2))
    assert not table.exists()
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert table.count() == 1


@pytest.mark.parametrize("bucket_by", [[], ["id"]])
def test_upserts_and_deletes_match_reference_model_across_compactions(
    spark, table, any_size, bucket_by
):
    table.bucket_by, lookup_keys_df = bucket_by, make_df(
        spark, [(3,), (41,)], "id bigint"
    )
    rng = random.Random(4)
    expected = (
        [(row_id, "first") for row_id in range(40)]
        + [(None, "no id")] * 15
        + [(3, "first")] * 15
    )
    table.replace(make_df(spark, expected, SCHEMA))
    for batch_id in range(7):
        *upserted_ids, deleted_id = rng.sample([*range(8), *range(40, 50)], 4)
        rows = [
            (row_id, f"turn {batch_id}") for row_id in [*upserted_ids, upserted_ids[0]]
        ]
        table.merge(
            make_df(spark, rows, SCHEMA),
            ["id"],
            deleted=make_df(spark, [(deleted_id,)], "id int"),
        )
        expected = [
            row for row in expected if row[0] not in (*upserted_ids, deleted_id)
        ] + rows
        assert to_multiset(table.read()) == to_multiset(expected)
        assert len(table.published().patches) <= 2
        matched_df = table.read_around(lookup_keys_df, ["id"]).where("id IN (3, 41)")
        assert to_multiset(matched_df) == to_multiset(
            row for row in expected if row[0] in (3, 41)
        )
    assert table.published().base != table.version(1).base


def test_merge_writes_only_patches_until_compaction(spark, table):
    table.replace(make_df(spark, [(1, "old"), (2, "old")], SCHEMA))
    table.merge(make_df(spark, [(2, "new")], SCHEMA), ["id"])
    assert table.published().base == table.version(1).base
    with pytest.raises(ValueError, match="compact"):
        table.location()
    with pytest.raises(ValueError, match="merged by"):
        table.merge(make_df(spark, [(2, "new")], SCHEMA), ["note"])

    table.compact()
    assert to_multiset(
        spark.read.parquet(escape_glob(table.location()))
    ) == to_multiset([(1, "old"), (2, "new")])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_bucketed_write_avoids_one_file_per_task_per_bucket(spark, table, adaptive):
    table.bucket_by = ["id"]
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": adaptive},
    ):
        table.replace(spark.range(2000, numPartitions=8))
        table.merge(spark.range(1000, 3000, numPartitions=8), ["id"])
    version = table.published()
    for folder in (version.base, *version.patches):
        assert 8 <= len(list(Path(table.path, folder).glob("*/*.parquet"))) < 2 * 8
    assert to_multiset(table.read()) == to_multiset(spark.range(3000))


def test_hot_key_rows_are_written_by_multiple_tasks(spark, table, many_tasks):
    table.bucket_by = ["id"]
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS id"
    )
    table.replace(skewed_df)
    rows_per_file = to_multiset(table.read().select(input_file_name()))
    assert len(rows_per_file) < 2 * 16 and max(rows_per_file.values()) < 4000 / 5
    assert to_multiset(table.read()) == to_multiset(skewed_df)


def test_superseded_folders_include_old_and_abandoned_but_not_in_progress_writes(
    spark, table
):
    abandoned = table.stage(spark.range(1))
    for size in range(3):
        table.replace(spark.range(size))
    table.stage(spark.range(1))

    folders = [
        f"{table.path}/{version.base}"
        for version in (abandoned, table.version(1), table.version(2))
    ]
    assert table.superseded_folders(keep_versions=2) == sorted(folders[:2])
    assert table.superseded_folders() == sorted(folders)
    assert all(Path(folder).is_dir() for folder in folders)


def test_create_does_not_overwrite_existing_table(spark, table):
    table.create(spark.range(2))
    with pytest.raises(FileExistsError):
        table.create(spark.range(1))
    assert table.count() == 2
