"""Tests for change history, employee movements and feed spike detection. All data is synthetic."""

from datetime import date, datetime

import pytest

from rostersift.plans.changes import queries
from rostersift.plans.changes.feeds import mark_spikes
from rostersift.plans.changes.history import build_history, count_movements
from rostersift.plans.schema import UPDATE_SCHEMA
from tests.support import (
    make_df,
    update_record,
)

LOAD_TIME = datetime(2026, 1, 1)
CAREER_UPDATES = [
    update_record(1, "7", day=1),
    update_record(2, "007", day=2, department="HR", salary="61250"),
    update_record(3, "7", day=3, department="sales"),
    update_record(4, "7", day=3, department="it", salary="70000"),
    update_record(5, "7", day=9, department="it", salary="70000", status="terminated"),
]


def march_timestamp(day):
    return datetime(2025, 3, day)


def test_history_creates_version_only_when_values_change(spark):
    history_df = build_history(
        make_df(spark, CAREER_UPDATES * 2, UPDATE_SCHEMA)
    ).orderBy("version")
    assert history_df.select(
        "version", "department", "status", "valid_from", "valid_to"
    ).collect() == [
        (1, "HR", "Active", march_timestamp(1), march_timestamp(3)),
        (2, "IT", "Active", march_timestamp(3), march_timestamp(9)),
        (3, "IT", "Terminated", march_timestamp(9), None),
    ]


def test_transfer_is_counted_in_both_departments(spark):
    movements = (
        count_movements(make_df(spark, CAREER_UPDATES, UPDATE_SCHEMA))
        .orderBy("department")
        .collect()
    )
    month = date(2025, 3, 1)
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in movements
    ] == [
        {"month": month, "department": "HR", "first_seen": 1, "transfers_out": 1},
        {
            "month": month,
            "department": "IT",
            "transfers_in": 1,
            "terminations": 1,
            "raises": 1,
        },
    ]


def test_spike_requires_large_and_statistically_significant_increase(spark):
    counts_by_source = {
        "broken": (100, 5, 30),
        "tiny": (4, 0, 2),
        "huge": (10**6, 50_000, 55_000),
    }
    rows = [
        (
            date(2025, 3, day),
            source,
            deliveries,
            latest_missing if day == 20 else baseline_missing,
        )
        for source, (
            deliveries,
            baseline_missing,
            latest_missing,
        ) in counts_by_source.items()
        for day in range(1, 21)
    ]
    rows.append((date(2025, 1, 1), "broken", 100, 100))
    daily_df = make_df(
        spark,
        rows,
        "change_day date, source_system string, deliveries bigint, missing_ids bigint",
    )
    spikes = mark_spikes(daily_df).where("is_spike").collect()
    assert spikes == [
        (date(2025, 3, 20), "broken", "missing_ids", 30, 100, 95, 1900, True)
    ]


def test_missing_and_invalid_values_are_not_counted_as_movements(spark, any_size):
    updates = [
        update_record(1, "7", day=1, status="Terminated"),
        *(
            update_record(
                day, "7", day, department=None, salary="n/a", status=" terminated"
            )
            for day in range(2, 14)
        ),
        update_record(14, "7", day=14, department=" ", salary="0", status=None),
        update_record(15, "7", day=15, salary="60000", status="gone"),
    ]
    [row] = (
        count_movements(make_df(spark, updates, UPDATE_SCHEMA)).drop("month").collect()
    )
    assert {name: value for name, value in row.asDict().items() if value} == {
        "department": "HR",
        "first_seen": 1,
        "pay_cuts": 1,
    }
