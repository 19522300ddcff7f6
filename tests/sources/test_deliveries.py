"""Reading CSV files, on lines that are made up and damaged on purpose."""

from pathlib import Path

from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from rostersift.plans.schema import LINE_SCHEMA
from rostersift.sources.deliveries import (
    list_deliveries,
    read_deliveries,
    read_lines,
    split_fields,
    unpack_deliveries,
    stream_deliveries,
)
from rostersift.streaming.runner import build_append_writer, read_appended, start_job
from tests.support import to_multiset, make_df, session_settings

SCHEMA = StructType([StructField(name, StringType()) for name in "abc"])
PARSE_CASES = {
    '1,"""$12,345""",x': ("1", '"$12,345"', "x"),
    '2,,""': ("2", None, None),
    "3": ("3", None, None),
    "4,b,c,extra": ("4", "b", "c"),
    "4" + ",x" * 30_000: ("4", "x", "x"),
    '5,"cut, off': ("5", "cut, off", None),
    " 6 ,\t,back\\": (" 6 ", "\t", "back\\"),
    "\t": ("\t", None, None),
    '8,"': ("8", None, None),
    '9,"b,"': ("9", "b,", None),
    '"': (None, None, None),
    "#7,b,c": ("#7", "b", "c"),
    "a,b,c": ("a", "b", "c"),
}


def test_fields_map_by_position_and_malformed_lines_are_isolated(spark, tmp_path):
    name = "north + south [100%].csv"
    (tmp_path / name).write_bytes(
        "\r\n".join(["", "c,b,a", "  ", *PARSE_CASES]).encode()
    )
    assert to_multiset(read_deliveries(spark, str(tmp_path), SCHEMA)) == to_multiset(
        (*row, name) for row in PARSE_CASES.values()
    )
    delivery = list_deliveries(spark, str(tmp_path)).first()
    assert delivery.file_name == name
    assert read_deliveries(
        spark, str(tmp_path), SCHEMA, only=[delivery.path]
    ).count() == len(PARSE_CASES)


def test_file_names_are_relative_to_inbox(spark, tmp_path):
    inbox = tmp_path / "boîte [1] 50%"
    names = ["february/north.csv", "january/north.csv"]
    for name in names:
        (inbox / name).parent.mkdir(parents=True)
        (inbox / name).write_text("a,b,c\n1,2,3\n")

    def get_file_names(df):
        return sorted({row.file_name for row in df.collect()})

    assert get_file_names(read_deliveries(spark, str(inbox), SCHEMA)) == names
    assert (
        get_file_names(list_deliveries(spark, str(inbox)))
        == get_file_names(read_lines(spark, str(inbox)))
        == names
    )
    assert get_file_names(read_deliveries(spark, str(inbox / names[0]), SCHEMA)) == [
        "north.csv"
    ]


def test_archive_round_trips_even_when_split_into_parts(spark, any_size):
    cases = PARSE_CASES | {" \t": (" \t", None, None)}
    lines = [*[""] * 12, "header", *cases, *[" "] * 20, *cases]
    names = ["plain.csv", "_hidden", "a/b=c%20+*~[é].csv", ""]
    archive_df = make_df(
        spark,
        [(name, number, line) for name in names for number, line in enumerate(lines)],
        LINE_SCHEMA,
    )
    expected = [(*row, name) for name in names for row in cases.values()] * 2
    assert to_multiset(
        read_deliveries(spark, unpack_deliveries(archive_df), SCHEMA)
    ) == to_multiset(expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {number}" * (number % 4) for number in range(300)],
        "short.csv": ["", "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_batch_and_streaming_reads_match_regardless_of_file_splits(
    spark, inbox, warehouse
):
    cases = PARSE_CASES | {'"a,1",b,"c,"' + ",x" * 1_100_000: ("a,1", "b", "c,")}
    headers = {"tab.csv": "\t", "named.csv": "a,b,c"}
    for name, header in headers.items():
        (inbox / name).write_text("\n".join([header, *cases, *cases]))
    expected = to_multiset(
        [(*row, name) for name in headers for row in cases.values()] * 2
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        assert to_multiset(read_deliveries(spark, str(inbox), SCHEMA)) == expected
    stream_df = stream_deliveries(spark, str(inbox), SCHEMA)
    writers = {"rows": build_append_writer(stream_df, warehouse, "rows")}
    job = start_job(
        warehouse,
        writers,
        lambda: read_appended(warehouse, "rows", stream_df.schema),
        every=None,
    )
    assert to_multiset(job.finish()) == expected


def test_split_fields_matches_csv_reader(spark):
    lines_df = make_df(spark, zip(PARSE_CASES), "line string")
    actual = lines_df.select("line", split_fields(col("line"))).collect()
    assert {line: (*fields, None, None)[:3] for line, fields in actual} == PARSE_CASES


def test_unpack_is_idempotent_lossless_and_uses_at_most_two_folders(
    spark, inbox, many_tasks
):
    lines = [f'{number},"' for number in range(3000)]
    archive_df = make_df(
        spark, [("long.csv", *row) for row in enumerate(lines)], LINE_SCHEMA
    )
    for _ in range(2):
        unpack_deliveries(archive_df, str(inbox))
    [delivery] = list_deliveries(spark, str(inbox)).collect()
    parts = list(Path(delivery.path.removeprefix("file:")).glob("*/part-*"))
    assert len(parts) > 4 and len({part.parent for part in parts}) == 2
    assert sorted(
        line for part in parts for line in part.read_text().splitlines()
    ) == sorted(lines)
