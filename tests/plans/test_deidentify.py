"""Tests for the de-identified analyst export. All employee data and secrets are synthetic."""

import hmac
from collections import defaultdict

import pytest
from rostersift.plans.schema import STORED
from rostersift.plans.workforce import deidentify
from rostersift.plans.workforce.queries import deidentified_export
from tests.support import assert_column_mapping, to_multiset


def compute_expected_pseudonym(employee_id, secret):
    return (
        None
        if employee_id is None
        else hmac.digest(secret.encode(), str(employee_id).encode(), "sha256").hex()
    )


@pytest.mark.parametrize("secret", ["short", "é" * 100])
def test_pseudonyms_match_hmac_sha256(spark, secret):
    cases = {
        employee_id: compute_expected_pseudonym(employee_id, secret)
        for employee_id in (None, 0, -7, 2**62)
    }
    assert_column_mapping(
        spark, lambda column: deidentify.pseudonymize(column, secret), cases, "bigint"
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_generalization_levels_match_python_reference(
    spark, request, dataset, as_if_large
):
    data_dir = request.getfixturevalue(dataset)
    remaining_rows = STORED.read(spark, data_dir).collect()
    expected = []
    for level in range(5):
        groups = defaultdict(list)
        for row in remaining_rows:
            quasi_identifiers = (
                row.department,
                row.age and row.age // 10 * 10,
                row.state,
                row.zip_code and row.zip_code[:3],
            )
            groups[quasi_identifiers[: 4 - level] + (None,) * level].append(row)
        remaining_rows = []
        for group_key, rows in groups.items():
            if len({row.employee_id for row in rows} - {None}) < 5:
                remaining_rows += rows
            else:
                expected += [
                    (
                        compute_expected_pseudonym(row.employee_id, "s"),
                        level,
                        *group_key,
                        row.salary_band,
                        row.status,
                    )
                    for row in rows
                ]
    assert to_multiset(deidentified_export(spark, data_dir, secret="s")) == to_multiset(
        expected
    )
