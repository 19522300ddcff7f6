"""Tests for interrupted loads, idempotent reruns and malformed input files. All data is synthetic."""

import pytest
from rostersift.plans.loading.csv_loads import load_new_files
from rostersift.plans.loading.file_checks import check_files, find_overlaps
from rostersift.plans.loading.file_repairs import repair_deliveries
from rostersift.plans.schema import (
    AS_OF,
    LINE_SCHEMA,
    RAW_FIELDS,
    RAW_SCHEMA,
    TARGET_RULES,
)
from rostersift.sources.deliveries import read_deliveries
from rostersift.sources.exports import CsvExport
from tests.support import (
    HEADER,
    StoppedError,
    to_multiset,
    csv_line,
    write_delivery,
    make_df,
    raw_record,
    stop_job,
)

DELIVERIES = {
    "a.csv": [raw_record("1"), raw_record("01"), raw_record("2"), raw_record("3")],
    "b.csv": [raw_record("1"), raw_record("2", email="broken")],
    "c.csv": [raw_record("3"), raw_record("03")],
    "only_a_header.csv": [],
}
EXPECTED_ROWS = [(1, "b.csv"), (2, "a.csv"), (3, "c.csv"), (3, "c.csv")]
EXPECTED_LEDGER = [
    ("a.csv", 4, 4),
    ("b.csv", 2, 1),
    ("c.csv", 2, 2),
    ("only_a_header.csv", 0, 0),
]


def make_line_archive(spark, **files):
    rows = [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def build_column_ddl(field):
    """Return the Derby DDL for an employee table column, including its constraints."""
    name = field.name
    data_type = field.dataType.simpleString().removesuffix("_ntz")
    if data_type == "string":
        data_type = f"VARCHAR({TARGET_RULES.max_lengths.get(name, 30_000)})"
    constraints = {"NOT NULL": TARGET_RULES.not_null, "UNIQUE": TARGET_RULES.unique}
    return " ".join(
        [
            name,
            data_type,
            *(
                constraint
                for constraint, columns in constraints.items()
                if name in columns
            ),
        ]
    )


def test_loads_each_file_once_regardless_of_arrival_order(spark, inbox, warehouse):
    target = warehouse.table("employees")
    ledger = warehouse.table("files")
    for new_files in (["only_a_header.csv"], ["b.csv"], ["a.csv", "c.csv"], []):
        for file_name in new_files:
            write_delivery(inbox, file_name, DELIVERIES[file_name])
        assert load_new_files(spark, str(inbox), target, ledger, AS_OF) == len(
            new_files
        )
        for file_name in new_files:
            write_delivery(inbox, file_name, [raw_record("99")])
    assert to_multiset(target.read().select("employee_id", "file_name")) == to_multiset(
        EXPECTED_ROWS
    )
    assert to_multiset(ledger.read()) == to_multiset(EXPECTED_LEDGER)
    assert target.published().number == 3


def test_retry_is_idempotent_after_failure_between_table_and_ledger_writes(
    spark, inbox, warehouse, monkeypatch
):
    target = warehouse.table("employees")
    ledger = warehouse.table("files")
    for file_name, records in DELIVERIES.items():
        write_delivery(inbox, file_name, records)
    with monkeypatch.context() as patch, pytest.raises(StoppedError):
        patch.setattr(ledger, "publish", stop_job)
        load_new_files(spark, str(inbox), target, ledger, AS_OF, files_per_step=2)

    assert load_new_files(
        spark, str(inbox), target, ledger, AS_OF, files_per_step=2
    ) == len(DELIVERIES)
    assert to_multiset(target.read().select("employee_id", "file_name")) == to_multiset(
        EXPECTED_ROWS
    )
    assert to_multiset(ledger.read()) == to_multiset(EXPECTED_LEDGER)


def test_malformed_lines_are_quarantined_with_line_numbers(spark, warehouse):
    valid_line = csv_line(raw_record("1"))
    malformed_lines = [HEADER, '2,"open', "3,short", valid_line + ","]
    lines_df = make_line_archive(
        spark,
        good=[" ", HEADER.upper(), valid_line, *malformed_lines],
        bad=["x", valid_line],
    )
    quarantine = warehouse.table("faulty")
    assert to_multiset(check_files(lines_df, quarantine)) == to_multiset(
        [("good", True, 5, 1, 1, 1, 1, 1), ("bad", False, 1, *[0] * 5)]
    )
    expected_errors = {
        4: "repeated_header",
        5: "unclosed_quote",
        6: "short_line",
        7: "long_line",
    }
    assert to_multiset(quarantine.read().drop("line_text")) == to_multiset(
        ("good", *row) for row in expected_errors.items()
    )


def test_find_overlaps_reports_file_with_largest_overlap(spark):
    lines_df = make_line_archive(
        spark,
        a=[HEADER, "1"],
        b=[HEADER, "2", "3", "3"],
        c=[HEADER, "1", "2", "3", "4", ""],
        d=[HEADER],
    )
    assert to_multiset(find_overlaps(lines_df)) == to_multiset(
        [("a", 1, 0, 0, None), ("b", 3, 0, 0, None), ("c", 4, 3, 75, "b")]
    )


def test_malformed_files_are_rewritten_in_standard_layout(spark, warehouse, any_size):
    record = raw_record("1", salary="$61,250.5", address='The "Mill"')
    valid_line = csv_line(record)
    unquoted_line = csv_line(record).replace('"$61,250.5"', "$61,250.5")
    reversed_line = csv_line(
        dict(zip(RAW_FIELDS, reversed(record.values()), strict=True))
    )
    malformed_lines = [
        valid_line + ",x",
        '\ufeff2,"open',
        "3,short",
        unquoted_line + ",x",
    ]
    lines_df = make_line_archive(
        spark,
        headless=[
            "\ufeff" + valid_line,
            HEADER,
            unquoted_line,
            valid_line + ',,""',
            " ",
            *malformed_lines,
        ],
        swapped=[
            "",
            "\ufeffBadge," + ",".join(reversed(RAW_FIELDS)).upper(),
            f"9,{reversed_line}",
        ],
    )
    export = CsvExport(spark, warehouse.folder("files"))
    quarantine = warehouse.table("damaged")
    outcomes_df = repair_deliveries(lines_df, export, quarantine)

    recovered_lines = [
        ("headless", 1, "complete"),
        ("headless", 3, "rejoined"),
        ("headless", 4, "trimmed"),
    ]
    assert to_multiset(outcomes_df) == to_multiset(
        [
            (*row, *record.values())
            for row in [*recovered_lines, ("swapped", 3, "complete")]
        ]
        + [
            ("headless", line_number, "damaged", *[None] * 15)
            for line_number in range(6, 10)
        ]
    )
    assert to_multiset(
        read_deliveries(spark, export.location(), RAW_SCHEMA).drop("file_name")
    ) == {tuple(record.values()): 4}
    assert to_multiset(quarantine.read()) == to_multiset(
        ("headless", *row) for row in enumerate(malformed_lines, start=6)
    )
