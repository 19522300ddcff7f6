"""Tests for entity resolution of people with multiple employee IDs. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

from rostersift.plans.identity.duplicates import cluster_people
from rostersift.plans.identity.merging import run_merge
from rostersift.plans.schema import AS_OF, STORED_SCHEMA
from tests.support import make_df, stored_record


def collect_clusters(spark, records):
    return {
        row[0]: row[1:]
        for row in cluster_people(make_df(spark, records, STORED_SCHEMA)).collect()
    }


def test_clusters_transitively_across_match_keys_and_ignores_blanks(spark):
    records = [
        stored_record(3, email=" SAME@example.com", last_name="Sato"),
        stored_record(2, email="same@example.com"),
        stored_record(1, first_name="ADA "),
        stored_record(4, email=" ", last_name=""),
        stored_record(5, email=" ", last_name=""),
    ]
    assert collect_clusters(spark, records) == {
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        4: (4, 1),
        5: (5, 1),
    }


def test_email_shared_by_more_than_20_ids_is_treated_as_placeholder(spark):
    linked_ids = range(20)
    unlinked_ids = range(100, 121)
    records = [
        stored_record(n, email=f"desk{n // 100}@example.com", birth_date=None)
        for n in (*linked_ids, *unlinked_ids)
    ]
    assert collect_clusters(spark, records * 2) == dict.fromkeys(
        linked_ids, (0, 20)
    ) | {employee_id: (employee_id, 1) for employee_id in unlinked_ids}


def test_merge_keeps_latest_usable_values_and_remaps_manager_ids(
    spark, warehouse, any_size
):
    latest_ts = datetime(2025, 6, 1)
    earlier_ts = datetime(2025, 1, 1)
    records = [
        stored_record(
            5,
            updated_at=latest_ts,
            job_title=" ",
            address="",
            city="Nowhere",
            manager_id=3,
            salary=None,
        ),
        *[
            stored_record(
                3,
                updated_at=earlier_ts,
                job_title=" Lead",
                city=None,
                manager_id=99,
                salary=Decimal(90_000),
            )
        ]
        * 12,
        stored_record(5, updated_at=earlier_ts, job_title="Aide"),
        stored_record(3, updated_at=None, job_title="Abbot"),
        stored_record(7, last_name="Sato", manager_id=5, address=None, department=""),
        stored_record(None),
    ]
    merged, id_map, unidentified = map(
        warehouse.table, ("merged", "ids", "unidentified")
    )
    run_merge(
        make_df(spark, records, STORED_SCHEMA), merged, id_map, unidentified, AS_OF
    )

    columns = [
        "employee_id",
        "email",
        "job_title",
        "department",
        "salary_band",
        "manager_id",
        "city",
        "merged_ids",
    ]
    assert sorted(merged.read().select(columns).collect()) == [
        (3, "ada5@example.com", " Lead", "HR", "Senior", 99, None, 2),
        (7, "ada7@example.com", "Clerk", None, "Mid", 3, "Alden", 1),
    ]
    assert sorted(id_map.read().collect()) == [(3, 3), (5, 3), (7, 7)]
    assert [row.asDict() for row in unidentified.read().collect()] == [
        stored_record(None)
    ]
