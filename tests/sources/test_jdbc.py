"""Tests for JDBC tables, using an embedded Derby database."""

import pytest
from pyspark.sql import DataFrameWriter
from rostersift.sources.jdbc import (
    SETTING_PREFIX,
    Database,
    DatabaseError,
    DatabaseTable,
    get_configured_database,
)
from tests.support import to_multiset, make_df, get_largest_task_share, session_settings

SCHEMA = "id bigint, grade int"
TABLE_DDL = "CREATE TABLE staff (id BIGINT PRIMARY KEY, grade INT NOT NULL, site VARCHAR(9) DEFAULT 'north')"


@pytest.fixture
def table(spark, database):
    return DatabaseTable(spark, database, "staff", split_by="id")


@pytest.fixture
def declared_table(spark, database):
    table = DatabaseTable(spark, database, "staff", split_by="id", keep_definition=True)
    table.execute(TABLE_DDL)
    table.replace(make_df(spark, [(1, 1), (2, 2)], SCHEMA))
    return table


def list_table_names(spark, database):
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return [
        row[0]
        for row in spark.read.format("jdbc")
        .options(url=database.url, query=query)
        .load()
        .collect()
    ]


def test_replace_overwrites_rows_and_schema_and_leaves_no_staging_table(
    spark, database, table
):
    table.replace(spark.range(5))
    table.replace(make_df(spark, [(7, None), (7, None)], SCHEMA))
    assert table.read().collect() == [(7, None)] * 2
    assert list_table_names(spark, database) == ["STAFF"]


def test_partitioned_read_returns_each_row_once(spark, database, table):
    rows = [(row_id, 0) for row_id in [None, -(2**63), 2**63 - 1, *range(50)]]
    table.replace(make_df(spark, rows, SCHEMA))
    assert table.read().rdd.getNumPartitions() == database.connections
    assert to_multiset(table.read()) == to_multiset(rows)
    assert get_largest_task_share(table.read()) < 1 / 5


def test_declared_table_preserves_column_defaults(spark, declared_table):
    declared_table.replace(make_df(spark, [(3, 3)], SCHEMA))
    assert declared_table.read().collect() == [(3, 3, "north")]


@pytest.mark.parametrize(
    "rows, schema",
    [
        ([(1, 5), (1, 6)], SCHEMA),
        ([(1, None)], SCHEMA),
        ([(1, 5)], "id bigint, rank int"),
    ],
    ids=["repeated_key", "missing_value", "unknown_column"],
)
def test_rejected_write_leaves_declared_table_unchanged(
    spark, database, declared_table, rows, schema
):
    with pytest.raises(DatabaseError):
        declared_table.replace(make_df(spark, rows, schema))
    with pytest.raises(DatabaseError):
        declared_table.merge(make_df(spark, rows, schema), ["id"])
    assert to_multiset(declared_table.read()) == to_multiset(
        [(1, 1, "north"), (2, 2, "north")]
    )
    assert list_table_names(spark, database) == ["STAFF"]


def test_merge_replaces_all_rows_for_matching_keys_only(spark, table):
    table.merge(make_df(spark, [(1, 0), (1, 1), (2, 0), (None, 0)], SCHEMA), ["id"])
    table.merge(make_df(spark, [(1, 9), (3, 9)], SCHEMA), ["id"])
    assert to_multiset(table.read()) == to_multiset([(1, 9), (2, 0), (3, 9), (None, 0)])


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, table, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))
        writer.mode("overwrite")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    table.replace(spark.range(10))
    assert table.count() == 10


def test_errors_distinguish_missing_table_from_connection_failure(spark, table):
    with pytest.raises(DatabaseError, match="no readable table staff"):
        table.read()
    with pytest.raises(DatabaseError, match="Could not connect"):
        DatabaseTable(
            spark, Database("jdbc:derby:memory:never_created"), "staff"
        ).count()


def test_settings_are_read_from_session_and_hidden_from_repr(spark):
    # The URL and password are dummy test values.
    settings = {
        f"{SETTING_PREFIX}url": "jdbc:postgresql://db.example/staff",
        f"{SETTING_PREFIX}password": "made-up",
    }
    assert get_configured_database(spark) is None
    with session_settings(spark, {**settings, f"{SETTING_PREFIX}connections": "64"}):
        database = get_configured_database(spark)
    assert database.options()["numPartitions"] == "64"
    assert database.options()["password"] == "made-up"
    assert "made-up" not in repr(database)
    assert "db.example" not in repr(database)


def test_dates_unsupported_by_jdbc_are_logged(spark, table, caplog):
    table.replace(
        spark.sql(
            "SELECT explode(array(DATE '1582-10-10', DATE '0000-01-01', DATE '1582-10-15')) AS day"
        )
    )
    assert "2 rows for staff have a day" in caplog.text
