"""Physical plan checks that catch scalability regressions small inputs would not otherwise reveal."""

import re

import pytest

from rostersift.catalog import QUERIES
from rostersift.plans.cleaning.extract import clean_extract
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT, STORED
from tests.support import get_physical_plan, session_settings, spark_work


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def test_cleaning_uses_one_scan_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        clean_extract(CURRENT_EXTRACT.read(spark, sample_dir), AS_OF)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_min" in plan.partition("Exchange")[2]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["conform_schema", "cleaning_change_log", "plausibility_violations"]
)
def test_query_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["stage_funnel", "defect_census", "column_profile"])
def test_report_scans_input_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "invalid_email_count",
            ["employee_id", "first_name", "last_name", "email", "hire_date"],
        ),
        ("hiring_cohorts", ["hire_date", "department", "status"]),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert re.findall(r"(\w+):", read_schema) == columns


def test_date_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(hire_date,2026-01-01\)",
        plan_of("hiring_cohorts"),
    )


@pytest.mark.parametrize(
    "name, table, jobs, reads, shuffles",
    [
        ("duplicate_person_clusters", STORED, 39, 2.5, 6),
        ("record_anomaly_scores", STORED, 31, 22, 14),
    ],
)
def test_jobs_reads_and_shuffles_are_bounded_without_broadcast(
    spark, sample_dir, name, table, jobs, reads, shuffles
):
    """``reads`` and ``shuffles`` cap the total rows read and shuffled, as multiples of the table's row count."""
    row_count = table.read(spark, sample_dir).count()
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), spark_work(spark) as metrics:
        QUERIES[name](spark, sample_dir).collect()
    assert metrics["jobs"] <= jobs
    assert metrics["read"] <= reads * row_count
    assert metrics["shuffled"] <= shuffles * row_count
