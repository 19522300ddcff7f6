"""Tests that exports round-trip without data loss, including through external readers."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rostersift.sources.exports import CsvExport, Export, PartitionedExport
from tests.support import to_multiset, make_df

SCHEMA = "id int, text string"
TEXTS = [None, "", " padded ", 'a "b", c', "ends in \\", "two\nlines", "cr\r\nlf"]
TEXTS += ['nul\0"', "007", "a/b=é", "HR", "hr", "x" * 400]
ROWS = list(enumerate(TEXTS))


def test_csv_export_round_trips_with_spark_and_python_readers(spark, tmp_path):
    export = CsvExport(spark, tmp_path, rows_per_file=2)
    export.replace(make_df(spark, ROWS, SCHEMA))
    assert to_multiset(export.read()) == to_multiset(
        (row_id, text or None) for row_id, text in ROWS
    )

    actual = []
    for path in Path(export.location()).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            actual += [(int(row["id"]), row["text"]) for row in csv.DictReader(file)]
    assert to_multiset(actual) == to_multiset(
        (row_id, text or "") for row_id, text in ROWS
    )


def test_partition_folders_are_unique_per_value_ignoring_case(spark, tmp_path):
    export = PartitionedExport(spark, tmp_path, by=["text"])
    export.replace(make_df(spark, ROWS, SCHEMA))
    assert to_multiset(export.read()) == to_multiset(ROWS)
    assert len(
        {folder.name.lower() for folder in Path(export.location()).glob("by_text=*")}
    ) == len(TEXTS)
    for text in (None, "", "a/b=é"):
        assert export.read_slice(text=text).collect() == [(TEXTS.index(text), text)]


def test_read_slice_prunes_other_partitions(spark, tmp_path):
    export = PartitionedExport(spark, tmp_path, by=["text"])
    export.replace(make_df(spark, [(1, "wanted"), (2, "other")], SCHEMA))
    [other_file] = Path(export.location()).glob("by_text=other*/*.parquet")
    other_file.write_text("damaged on purpose")
    assert export.read_slice(text="wanted").collect() == [(1, "wanted")]


def test_replace_drops_stale_partitions(spark, tmp_path):
    export = PartitionedExport(spark, tmp_path, by=["text"])
    export.replace(make_df(spark, [(1, "closed"), (2, "open")], SCHEMA))
    export.replace(make_df(spark, [(3, "open")], SCHEMA))
    assert export.read().collect() == [(3, "open")]
    assert export.read_slice(text="closed").collect() == []
    assert [
        folder.name[:12] for folder in (tmp_path / "current").glob("by_text=*")
    ] == ["by_text=open"]
    assert spark.read.parquet(f"{tmp_path}/current").select("id").collect() == [(3,)]


def test_external_reader_sees_only_last_successful_export(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    for size in (5, 2):
        export.replace(spark.range(size))
    with pytest.raises(PySparkException, match="disk full"):
        export.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    for path in (tmp_path, tmp_path / "current"):
        assert sorted(
            spark.read.csv(str(path), header=True, recursiveFileLookup=True).collect()
        ) == [("0",), ("1",)]


def test_replace_does_not_overwrite_non_export_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        Export(spark, tmp_path).replace(spark.range(1))
