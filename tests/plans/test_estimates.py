"""Tests that estimates and samples match exact DuckDB results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from rostersift.definitions import build_sql_definition
from rostersift.plans.audit.queries import approx_quantiles, audit_sample
from rostersift.plans.changes.queries import approx_changed_employees
from rostersift.plans.profiling.queries import (
    SPREAD_OUT_FIELDS,
    approx_uniqueness,
    frequent_values,
)
from tests.support import to_multiset, run_sql

UNPIVOT_SQL = "employees_raw UNPIVOT (value FOR column_name IN (COLUMNS(*)))"


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return run_sql(data_dir, query)[1]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_values_per_column(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        f"SELECT column_name, count(*), count(DISTINCT value) FROM {UNPIVOT_SQL} GROUP BY 1 ORDER BY 1",
    )
    estimates = sorted(approx_uniqueness(spark, data_dir).collect())
    assert estimates == [
        (name, row_count, about(distinct_count))
        for name, row_count, distinct_count in exact_counts
    ]
    assert all(row.distinct_estimate <= row.non_null_rows for row in estimates)


def test_frequent_values(spark, data_dir):
    [(total_rows,)] = run_exact_query(data_dir, "SELECT count(*) FROM employees_raw")
    value_counts = run_exact_query(
        data_dir, f"SELECT column_name, value, count(*) FROM {UNPIVOT_SQL} GROUP BY ALL"
    )
    exact_counts = {
        (name, value): count
        for name, value, count in value_counts
        if name in SPREAD_OUT_FIELDS
    }
    estimates = {
        (name, value): estimate
        for name, value, estimate in frequent_values(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= total_rows / 1000
    }
    assert all(
        abs(estimate - exact_counts[key]) <= total_rows / 2000 <= exact_counts[key]
        for key, estimate in estimates.items()
    )


def test_percentiles(spark, data_dir):
    estimates = sorted(approx_quantiles(spark, data_dir).collect())
    for column in ("age", "tenure_years", "salary"):
        stored_rows = run_exact_query(
            data_dir, f"SELECT {column} FROM employees_stored"
        )
        values = sorted(value for (value,) in stored_rows if value is not None)
        column_estimates = [row for row in estimates if row.column_name == column]
        assert [row.percentile for row in column_estimates] == [
            1,
            5,
            25,
            50,
            75,
            95,
            99,
        ]
        for _, percentile, count, estimate in column_estimates:
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert count == len(values)
            assert lower_rank < upper_rank
            assert lower_rank <= count * (percentile + 0.5) / 100
            assert upper_rank >= count * (percentile - 0.5) / 100


def test_changed_employees_per_day_and_rolling_30_days(spark, data_dir):
    query = f"""
        WITH changes AS (
            SELECT raw.source_system, CAST(changed_at AS DATE) AS day, employee_id
            FROM ({build_sql_definition("cleaned_updates")})
        )
        SELECT source_system, days.day, count(DISTINCT employee_id) FILTER (changes.day = days.day),
            count(DISTINCT employee_id)
        FROM (SELECT DISTINCT source_system, day FROM changes) AS days JOIN changes USING (source_system)
        WHERE days.day - changes.day BETWEEN 0 AND 29
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (source, day, *map(about, counts))
        for source, day, *counts in run_exact_query(data_dir, query)
    ]
    assert sorted(approx_changed_employees(spark, data_dir).collect()) == expected


def test_audit_sample_meets_department_quotas_and_is_subset_of_source(spark, data_dir):
    sample_df = audit_sample(spark, data_dir)
    department_counts = run_exact_query(
        data_dir, "SELECT department, count(*) FROM employees_stored GROUP BY ALL"
    )
    quotas = {
        (department, row_count): min(row_count, max(5, math.ceil(row_count / 100)))
        for department, row_count in department_counts
    }
    assert Counter(row[:2] for row in sample_df.collect()) == quotas

    records_df = sample_df.drop("department_rows")
    assert to_multiset(records_df) <= to_multiset(
        run_exact_query(
            data_dir, f"SELECT {', '.join(records_df.columns)} FROM employees_stored"
        )
    )
