"""Tests for deduplication, required-field filtering and schema conformance."""

from pyspark.sql.types import StructType

from rostersift.operators.rows import (
    conform_schema,
    dedupe_by_key,
    mark_duplicates,
    require_fields,
)
from tests.support import to_multiset, make_df

SCHEMA = "id string, name string, town string"
ROWS = [
    *[("7", "b", "x")] * 30,
    *[("7", "B", "z")] * 2,
    ("7", None, "a"),
    ("007", None, None),
    (None, "a", None),
    (None, "a", "y"),
    ("8", "\uffee", "x"),
    ("8", "\U0001f600", "x"),
]
DEDUPLICATED_ROWS = [
    ("7", "B", "z"),
    ("007", None, None),
    (None, "a", "y"),
    ("8", "\uffee", "x"),
]


def test_dedupe_keeps_smallest_row_by_code_point_with_nulls_last(spark):
    assert to_multiset(
        dedupe_by_key(make_df(spark, ROWS, SCHEMA), ["id"])
    ) == to_multiset(DEDUPLICATED_ROWS)


def test_dedupe_is_order_independent_and_idempotent(spark):
    deduped_df = dedupe_by_key(
        make_df(spark, ROWS[::-1], SCHEMA).repartition(7), ["id"]
    )
    assert to_multiset(dedupe_by_key(deduped_df, ["id"])) == to_multiset(
        DEDUPLICATED_ROWS
    )


def test_dedupe_counts_input_rows_per_key(spark):
    counts_df = dedupe_by_key(make_df(spark, ROWS, SCHEMA), ["id"], count_as="copies")
    assert {row.id: row.copies for row in counts_df.collect()} == {
        "7": 33,
        "007": 1,
        None: 2,
        "8": 2,
    }


def test_mark_duplicates_keeps_all_rows_and_leaves_one_unflagged_per_key(
    spark, any_size
):
    marked_rows = mark_duplicates(
        make_df(spark, ROWS, SCHEMA), ["id"], "lost"
    ).collect()
    assert to_multiset(row[:3] for row in marked_rows) == to_multiset(ROWS)
    assert to_multiset(row[:3] for row in marked_rows if not row.lost) == to_multiset(
        DEDUPLICATED_ROWS
    )


def test_require_fields_treats_empty_string_as_present(spark):
    df = make_df(spark, [("1", "", None), ("2", None, "x"), (None, "a", "x")], SCHEMA)
    assert require_fields(df, ["id", "name"]).collect() == [("1", "", None)]


def test_conform_schema_reorders_casts_and_drops_columns(spark):
    df = make_df(spark, [("7", "a", "x"), ("3000000000", "b", "x")], SCHEMA)
    assert to_multiset(
        conform_schema(df, StructType.fromDDL("name string, id int"))
    ) == to_multiset([("a", 7), ("b", None)])
