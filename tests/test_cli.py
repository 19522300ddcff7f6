"""Tests for the CLI, run in the shared test Spark session. All employee data is synthetic."""

from pathlib import Path

import pytest

from rostersift import cli
from rostersift.catalog import QUERIES
from rostersift.plans.schema import TARGET_TABLE
from tests.support import csv_line, write_delivery, raw_record


@pytest.fixture
def run(spark, inbox, monkeypatch, capsys):
    """Seed the inbox with three records and provide a CLI runner that checks the exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    write_delivery(
        inbox,
        "north.csv",
        [raw_record("1"), raw_record("2", state="Texas"), raw_record("E-3")],
    )

    def run(*arguments, status=0):
        assert cli.main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out.strip()

    return run


@pytest.fixture
def where(warehouse):
    return "--warehouse", warehouse.path


def test_list_prints_all_queries(run):
    assert [line.split(maxsplit=1)[0] for line in run("list").splitlines()] == list(
        QUERIES
    )


def test_load_audit_and_export(spark, run, inbox, where, tmp_path, caplog):
    run("load", inbox, *where, "--as-of", "2030-01-01")
    assert "the table now holds 2 rows" in caplog.text
    assert "|tenure|max_tenure|10.0|" in run("audit", *where).replace(" ", "")
    assert (
        spark.read.csv(run("export", tmp_path / "csv", *where), header=True).count()
        == 2
    )
    assert (
        "by_state"
        in spark.read.parquet(
            run("export", tmp_path / "sliced", *where, "--by", "state")
        ).columns
    )


def test_rejected_publish_fails_and_leaves_table_unchanged(
    run, inbox, where, warehouse
):
    as_of_args = ("--as-of", "2026-01-01")
    run("publish", inbox, *where, *as_of_args)
    original_path = warehouse.table(TARGET_TABLE).location()
    write_delivery(inbox, "south.csv", [raw_record("01")])
    run("publish", inbox, *where, *as_of_args, status=1)
    assert warehouse.table(TARGET_TABLE).location() == original_path
    run("publish", inbox, *where, *as_of_args, "--max-failure-pct", 50)
    replaced_path, rejected_path = run("superseded", *where, "--keep", 1).splitlines()
    assert replaced_path == original_path
    assert rejected_path != warehouse.table(TARGET_TABLE).location()


def test_load_new_and_watch_ingest_new_files(run, inbox, where, warehouse, caplog):
    run("load-new", inbox, *where)
    assert warehouse.table(TARGET_TABLE).count() == 2
    run("watch", inbox, *where)
    assert "2 records are staged" in caplog.text


def test_check_files_and_load_repaired_records(run, inbox, where, warehouse, tmp_path):
    assert "north.csv|true|3|" in run("check-files", inbox, *where).replace(" ", "")
    run("load", run("repair", inbox, tmp_path / "corrections"), *where)
    assert [
        row.employee_id for row in warehouse.table(TARGET_TABLE).read().collect()
    ] == [3]


def test_missing_inputs_are_reported_without_traceback(
    run, inbox, where, database, caplog
):
    error_cases = {
        "Nothing has been published": ("audit", *where),
        "no readable table": ("check-table", "--jdbc-url", database.url),
        "Say where the table is": ("load", inbox),
        "Path does not exist": ("load", inbox / "absent", *where),
    }
    for message, arguments in error_cases.items():
        run(*arguments, status=1)
        assert message in caplog.text


def test_headerless_file_is_repaired_loaded_and_deidentified(
    spark, run, inbox, where, tmp_path
):
    (inbox / "south.csv").write_text(
        "\n".join(csv_line(raw_record(employee_id)) for employee_id in "456")
    )
    # The secret is a dummy test value.
    (tmp_path / "secret").write_text("made-up")
    run("load", run("repair-files", inbox, tmp_path / "repaired", *where), *where)
    output_path = run(
        "deidentify",
        tmp_path / "released",
        *where,
        "--secret-file",
        tmp_path / "secret"
    )
    assert (
        spark.read.parquet(output_path).select("level", "department", "state").collect()
        == [(2, "HR", None)] * 5
    )
