"""Tests for the cleaning job on a small synthetic extract with hand-computed expected results."""

from datetime import date

import pytest
from rostersift.plans.cleaning.extract import clean_extract, build_filter_funnel
from rostersift.plans.schema import AS_OF, CLEAN_SCHEMA, RAW_SCHEMA
from tests.support import make_df, raw_record, stored_record

VALID_RECORDS = [
    raw_record("7"),
    raw_record("007", first_name=" ", salary="n/a"),
    raw_record("8", hire_date="2026-01-01"),
]
REJECTED_RECORDS = [
    (raw_record("7"), "duplicate_id"),
    (raw_record("9", email="valid@example.com"), "duplicate_id"),
    (raw_record("9", email="broken"), "bad_email"),
    (raw_record("10", hire_date="2026-01-02"), "future_hire_date"),
    (raw_record("11", hire_date="unknown", email=None), "future_hire_date"),
    (raw_record("12", hire_date="01/02/2099"), "bad_hire_date"),
    (raw_record("13", first_name=None, last_name=None), "bad_first_name"),
    (raw_record("14", last_name=None), "bad_last_name"),
    (raw_record(None), "bad_employee_id"),
]
EXPECTED_FUNNEL = [
    (1, "duplicate_id", 2, 10),
    (2, "future_hire_date", 2, 8),
    (3, "missing_required", 5, 3),
]


@pytest.fixture
def extract(spark):
    return make_df(
        spark, VALID_RECORDS + [record for record, _ in REJECTED_RECORDS], RAW_SCHEMA
    )


def test_valid_record_is_cast_and_enriched(spark):
    clean_df = clean_extract(make_df(spark, [raw_record("7")], RAW_SCHEMA), AS_OF)
    expected = stored_record(7, manager_id=1)
    assert clean_df.schema.toNullable() == CLEAN_SCHEMA
    assert clean_df.first().asDict() == {
        name: expected[name] for name in CLEAN_SCHEMA.names
    }


def test_as_of_date_determines_hire_date_cutoff_and_tenure(extract):
    tenures = {
        row.employee_id: row.tenure_years
        for row in clean_extract(extract, date(2027, 1, 1)).collect()
    }
    assert tenures == {7: 7, 8: 1, 10: 1}


def test_filter_funnel_accounts_for_every_row(extract):
    assert build_filter_funnel(extract, AS_OF).collect() == EXPECTED_FUNNEL
