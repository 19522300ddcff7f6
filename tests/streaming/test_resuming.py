"""Streams end with the same result however their input is split, and wherever they are stopped.

The updates are the made-up awkward ones: out of order, repeated, and a third of them for one employee.
"""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rostersift.plans.cleaning.fields import rejected_records
from rostersift.plans.schema import AS_OF, CSV_LINES, RAW_SCHEMA, STORED, UPDATES
from rostersift.sources.deliveries import stream_deliveries
from rostersift.sources.tables import FolderTable
from rostersift.streaming import queries
from rostersift.streaming.ingest import start_csv_ingest
from tests.awkward import generate_edge_case_tables
from tests.support import (
    StoppedError,
    add_file,
    make_arrow_table,
    assert_matches_definition,
    to_multiset,
    write_delivery,
    raw_record,
    update_record,
    write_dataset,
)

TABLES = generate_edge_case_tables()
BATCHES = [TABLES[UPDATES.name][start::3] for start in range(3)]


@pytest.fixture
def data_dir(tmp_path):
    return write_dataset(tmp_path / "data", {STORED.name: TABLES[STORED.name]})


def delete_last_commits(warehouse):
    """Leave the checkpoints as if the job had been killed after writing a batch but before noting so."""
    for commits in Path(warehouse.folder("checkpoints")).glob("*/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink()


@pytest.mark.parametrize(
    "stream",
    [
        queries.stream_dedupe_updates,
        queries.stream_quality_windows,
        queries.stream_band_distribution,
        queries.stream_email_conflicts,
        queries.stream_salary_jumps,
    ],
)
def test_restarts_and_replayed_batches_change_nothing(
    spark, data_dir, warehouse, stream
):
    for batch in BATCHES:
        delete_last_commits(warehouse)
        add_file(data_dir, UPDATES, batch)
        result = stream(spark, data_dir, output=warehouse.path)
    assert_matches_definition(result, stream.__name__, data_dir)


@pytest.mark.parametrize(
    "stream", [queries.stream_band_distribution, queries.stream_salary_jumps]
)
def test_a_stop_between_the_two_tables_of_a_batch_changes_nothing(
    spark, data_dir, warehouse, monkeypatch, stream
):
    publish, writes = FolderTable.publish, count(1)

    def stop_at_the_fourth_write(table, version):
        if next(writes) == 4:
            raise StoppedError
        publish(table, version)

    monkeypatch.setattr(FolderTable, "publish", stop_at_the_fourth_write)
    add_file(data_dir, UPDATES, BATCHES[0])
    stream(spark, data_dir, output=warehouse.path)
    add_file(data_dir, UPDATES, BATCHES[1])
    with pytest.raises(StreamingQueryException, match="StoppedError"):
        stream(spark, data_dir, output=warehouse.path)
    assert_matches_definition(
        stream(spark, data_dir, output=warehouse.path), stream.__name__, data_dir
    )


def test_late_updates_alter_and_withdraw_an_alert(spark, data_dir, warehouse):
    def alerts_after(*updates):
        add_file(
            data_dir,
            UPDATES,
            [
                update_record(day, "7", day, salary=str(salary))
                for day, salary in updates
            ],
        )
        found = queries.stream_salary_jumps(spark, data_dir, output=warehouse.path)
        return found.select("update_id", "previous_salary", "salary").collect()

    assert alerts_after((1, 100), (9, 144)) == [(9, 100, 144)]
    assert alerts_after((2, 110)) == [(9, 110, 144)]
    assert alerts_after((3, 120)) == []


def test_watched_files_are_staged_or_quarantined_exactly_once(spark, inbox, warehouse):
    def start(every=None):
        return start_csv_ingest(
            stream_deliveries(spark, str(inbox), RAW_SCHEMA), warehouse, AS_OF, every
        )

    records = [raw_record("1"), raw_record("2", email="broken")]
    write_delivery(inbox, "a.csv", records)
    start().finish()
    delete_last_commits(warehouse)

    job = start(every="100 milliseconds")
    try:
        write_delivery(inbox, "b.csv", records)
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()

    names = ["a.csv", "b.csv"]
    assert to_multiset(job.read().select("employee_id", "file_name")) == to_multiset(
        (1, name) for name in names
    )
    rejected = spark.read.parquet(warehouse.folder("rejected_records"))
    assert to_multiset(rejected) == to_multiset(
        (*records[1].values(), name, "bad_email") for name in names
    )


def test_archived_deliveries_are_ingested_once_over_several_runs(
    spark, data_dir, warehouse
):
    lines = make_arrow_table(TABLES[CSV_LINES.name], CSV_LINES.schema).to_pylist()
    first = lines[0]["file_name"]
    for wave in (True, False, None):
        add_file(
            data_dir,
            CSV_LINES,
            [line for line in lines if (line["file_name"] == first) == wave],
        )
        staged = queries.stream_csv_ingest(spark, data_dir, output=warehouse.path)
        assert_matches_definition(staged, "stream_csv_ingest", data_dir)


def test_the_update_log_keeps_one_state_store(spark, data_dir, warehouse):
    add_file(data_dir, UPDATES, BATCHES[0])
    queries.stream_dedupe_updates(spark, data_dir, output=warehouse.path)
    assert len(list(Path(warehouse.folder("checkpoints")).glob("*/state/[0-9]*"))) == 1
