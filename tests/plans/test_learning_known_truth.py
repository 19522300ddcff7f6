"""Tests for the models on a small synthetic dataset with ground-truth salaries, departments and duplicates."""

import random
import string
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from rostersift.plans.learning.departments import predict_departments
from rostersift.plans.learning.matching import propose_pairs, score_pairs
from rostersift.plans.learning.rules import learn_rules
from rostersift.plans.learning.salaries import predict_salaries
from rostersift.plans.schema import AS_OF, RAW_SCHEMA, REVIEW_SCHEMA, STORED_SCHEMA
from tests.support import make_df, raw_record, stored_record

ROLES = {
    "Clerk": ("HR", 40_000),
    "Buyer": ("Procurement", 60_000),
    "Chemist": ("R&d", 90_000),
}
GRADE_MULTIPLIERS = {"Trainee {}": 0.7, "{}": 1, "Senior {}": 1.4}
STATE_MULTIPLIERS = {"NY": 1.2, "TX": 1}
EDGE_CASE_EMPLOYEES = [
    *[dict.fromkeys(STORED_SCHEMA.names)] * 3,
    *[
        stored_record(
            None, job_title=" CLERK ", department="Treasury", salary=Decimal(4000)
        )
    ]
    * 4,
    stored_record(
        None,
        job_title="Never seen",
        department=" ",
        salary=Decimal(-1),
        hire_date=date(2030, 1, 1),
    ),
    stored_record(None, salary=Decimal("99999999.99")),
]


def make_employee(employee_id):
    rng = random.Random(employee_id)
    role, grade, state = (
        rng.choice(list(choices))
        for choices in (ROLES, GRADE_MULTIPLIERS, STATE_MULTIPLIERS)
    )
    department, base_salary = ROLES[role]
    salary = Decimal(
        round(base_salary * GRADE_MULTIPLIERS[grade] * STATE_MULTIPLIERS[state])
    )
    return stored_record(
        employee_id,
        job_title=grade.format(role),
        department=department,
        state=state,
        salary=salary,
    )


def predict_held_out(spark, predict_fn, **label_overrides):
    """Return predictions for held-out employees after corrupting their labels, which must not leak into training."""

    def collect_held_out(employees):
        return (
            predict_fn(make_df(spark, employees + EDGE_CASE_EMPLOYEES, STORED_SCHEMA))
            .where("held_out")
            .collect()
        )

    employees = [make_employee(employee_id) for employee_id in range(400)]
    held_out_ids = {row.employee_id for row in collect_held_out(employees)}
    predictions = collect_held_out(
        [
            (
                record | label_overrides
                if record["employee_id"] in held_out_ids
                else record
            )
            for record in employees
        ]
    )
    assert {row.employee_id for row in predictions} == held_out_ids
    assert 60 < len(held_out_ids) < 100
    return predictions


def test_predicts_true_salaries_despite_corrupted_labels(spark):
    for row in predict_held_out(
        spark, lambda df: predict_salaries(df, AS_OF), salary=Decimal(70_000)
    ):
        assert row.predicted_salary == pytest.approx(
            float(make_employee(row.employee_id)["salary"]), rel=0.03
        )


def test_predicts_true_departments_despite_corrupted_labels(spark):
    for row in predict_held_out(spark, predict_departments, department="Archives"):
        assert row.predicted_department == make_employee(row.employee_id)["department"]
        assert row.confidence > 0.85


def make_household(base_id):
    """Return records for a person, a misspelled duplicate and a relative, with consecutive IDs from ``base_id``."""
    rng = random.Random(base_id)

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    def random_birth_date():
        return str(date(1970, 1, 1) + timedelta(days=rng.randrange(10_000)))

    person = {
        "first_name": random_name(),
        "last_name": random_name(),
        "birth_date": random_birth_date(),
        "address": f"{base_id} Mill Road",
    }
    duplicate = person | {
        "last_name": person["last_name"][1:].upper(),
        rng.choice(["address", "email"]): None,
    }
    relative = person | {"first_name": random_name(), "birth_date": random_birth_date()}
    return [
        raw_record(str(base_id + offset), **fields)
        for offset, fields in enumerate([person, duplicate, relative])
    ]


def test_distinguishes_duplicates_from_relatives_in_reviewed_and_unreviewed_pairs(
    spark,
):
    reviewed_ids = range(0, 900, 10)
    unreviewed_ids = range(900, 1000, 10)
    edge_case_records = [
        raw_record(None),
        raw_record("TBD"),
        {"employee_id": " 010"},
        *make_household(20),
    ]
    raw_df = make_df(
        spark,
        [
            row
            for base_id in (*reviewed_ids, *unreviewed_ids)
            for row in make_household(base_id)
        ]
        + edge_case_records,
        RAW_SCHEMA,
    )
    # Every 20th household is mislabelled, and two reviews reference unknown or invalid employee IDs.
    labelled_pairs = [
        (n + offset, str(n + offset), str(n), (offset == 1) != (n % 200 == 0))
        for n in reviewed_ids
        for offset in (1, 2)
    ]
    reviews_df = make_df(
        spark,
        [*labelled_pairs, (-1, "10", "5000", True), (-2, "TBD", "10", None)],
        REVIEW_SCHEMA,
    )

    held_out_rows = score_pairs(reviews_df, raw_df).where("held_out").collect()
    assert (
        mean(
            (row.match_probability >= 0.5) == (row.review_id % 10 == 1)
            for row in held_out_rows
        )
        == 1
    )
    matches_df = (
        propose_pairs(reviews_df, raw_df)
        .where("match_probability >= 0.5")
        .select("left_id", "right_id")
    )
    assert sorted(matches_df.collect()) == [
        (base_id, base_id + 1) for base_id in unreviewed_ids
    ]


def test_finds_duplicate_pair_despite_namesake_with_smaller_id(spark, any_size):
    namesake_overrides = {
        "address": "9 Quay Street",
        "city": "Farport",
        "zip_code": "99999",
        "job_title": "Pilot",
    }

    def make_namesake_group(base_id):
        """Return a different person with the same name and birth date, followed by a true duplicate pair."""
        person, duplicate, _ = make_household(base_id + 1)
        return [
            person
            | namesake_overrides
            | {"employee_id": str(base_id), "email": f"Ada{base_id}@Example.com"},
            person,
            duplicate,
        ]

    reviewed_ids = range(100, 700, 10)
    reviews = [
        (n + offset, str(n + offset), str(n + 2), offset == 1)
        for n in reviewed_ids
        for offset in (0, 1)
    ]
    duplicates = [
        raw_record(str(employee_id), email="z@example.com")
        for employee_id in (-1, 0, *range(10, 40))
    ]
    raw_df = make_df(
        spark,
        [row for base_id in (1, *reviewed_ids) for row in make_namesake_group(base_id)]
        + duplicates,
        RAW_SCHEMA,
    )
    candidate_pairs = propose_pairs(
        make_df(spark, reviews, REVIEW_SCHEMA), raw_df
    ).collect()
    matches = sorted(row[:2] for row in candidate_pairs if row.match_probability >= 0.5)
    assert matches == [(2, 3), *((10, employee_id) for employee_id in range(11, 40))]
    # In addition to the matches, each namesake appears in one low-probability candidate pair.
    assert len(candidate_pairs) == len(matches) + 1 + len(reviewed_ids)


def test_salary_model_handles_more_titles_than_weights_and_long_tenure(spark):
    def compute_salary(employee_id):
        return Decimal(30_000 + employee_id % 40 * 2000)

    title_records = [
        stored_record(
            n, job_title=f"T{n % 40}", state=str(n // 40), salary=compute_salary(n)
        )
        for n in range(480)
    ]
    for row in predict_salaries(
        make_df(spark, title_records, STORED_SCHEMA), AS_OF, model_size=1
    ).collect():
        assert row.predicted_salary == pytest.approx(float(row.salary), rel=0.03)

    cohorts = [(date(1960, 1, 1), 80_000), (None, 50_000)]
    tenure_records = [
        stored_record(n, hire_date=cohorts[n % 2][0], salary=Decimal(cohorts[n % 2][1]))
        for n in range(40)
    ]
    for row in predict_salaries(
        make_df(spark, tenure_records, STORED_SCHEMA), AS_OF
    ).collect():
        assert row.predicted_salary == pytest.approx(float(row.salary), rel=0.03)


def test_learns_rules_for_long_strings_and_large_value_sets(spark):
    rows = [("x" * 1991 + f"{n:04}", f"site {n % 100}") for n in range(1000)]
    learned_rules = learn_rules(make_df(spark, rows, "note string, site string"))
    rule_values = {(rule.column, rule.kind): rule.values for rule in learned_rules}
    assert rule_values["note", "max_length"] == (2500,)
    assert len(rule_values["site", "allowed_values"]) == 100
