"""Tests that compare each query with an independent reference SQL definition run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rostersift import workspace
from rostersift.catalog import QUERIES
from rostersift.definitions import definition_files
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_definition,
    session_settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in definition_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in definition_files()]
# Run the edge-case dataset through the large-table code paths, in a time zone with daylight saving time.
DATASETS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def find_leaked_intermediates(result_df):
    """Return the intermediates in the current scope that are still on disk but not read by the result."""
    scanned = workspace._find_scanned_intermediates(result_df)
    scoped = workspace._scoped_intermediates.get().items()
    return [
        name
        for name, entry in scoped
        if not entry.is_output and name not in scanned and Path(entry.folder).exists()
    ]


@pytest.fixture(scope="module", params=DATASETS)
def comparisons(request, spark):
    """Compare the selected queries on one dataset concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(name):
        with workspace.temporary_results():
            result_df = QUERIES[name](spark, data_dir)
            assert find_leaked_intermediates(result_df) == []
            assert_matches_definition(result_df, name, data_dir)

    with session_settings(spark, DATASETS[request.param]), ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        return {name: pool.submit(compare, name) for name in dict.fromkeys(query_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
