"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb

from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """anchor cell count depth digest epochs key level path place range rest row segment shingles size slot
start term tokens version words""".split() + [
    "a.b"
]


def generate_words(seed, length, vocabulary=5000):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark, texts):
    """Build a documents DataFrame from a dict or (doc_id, text) pairs. A text may be given as a list of words."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return make_df(
        spark,
        [
            (doc_id, " ".join(text) if isinstance(text, list) else text)
            for doc_id, text in pairs
        ],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df, *extra_names):
    """Add string columns whose names could collide with an operator's internal columns."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]),
    )


def assert_matches_sql(actual_df, sql, **tables):
    """Assert that ``actual_df`` matches the result of a DuckDB query over the given DataFrames or Parquet files."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            source = (
                connection.read_parquet(str(table))
                if isinstance(table, Path)
                else table.toArrow()
            )
            connection.register(name, source)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def write_tables(folder, **tables):
    """Write DataFrames as Parquet tables in a dataset folder and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
