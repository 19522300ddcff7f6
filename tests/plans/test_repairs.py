"""Repairs are made only where there is one reading. Every value is made up, and damaged on purpose."""

from decimal import Decimal

from rostersift.plans.cleaning.extract import clean_extract
from rostersift.plans.repairs.emails import suggest_emails
from rostersift.plans.repairs.records import repair_records
from rostersift.plans.repairs.values import suggest_categories, suggest_salaries
from rostersift.plans.schema import AS_OF, RAW_SCHEMA
from tests.support import to_multiset, make_df, raw_record


def test_completes_emails_only_with_frequent_unambiguous_domains(spark, any_size):
    domain_counts = {"example.com": 200, "example.con": 20, "mail.example.com": 20}
    domain_counts |= {"twin.org": 20, "twin.net": 20, "rare.org": 19}
    expected_repairs = {
        "Ada@Example": ("ada@example.com", "missing_ending"),
        "adaexample.com": ("ada@example.com", "missing_at"),
        "adamail.example.com": ("ada@mail.example.com", "missing_at"),
        "ada@@rare.org.\t": ("ada@rare.org", "stray_characters"),
        "ada@rare.org;ADA@rare.org": ("ada@rare.org", "stray_characters"),
    }
    unrepairable_emails = [
        "ada@twin",
        "ada@rare",
        "example.com",
        "a b@example",
        "a@rare.org;b@rare.org",
        "none",
        ".",
        " ",
        None,
    ]
    emails = [
        *(
            f"someone@{domain}"
            for domain, count in domain_counts.items()
            for _ in range(count)
        ),
        *expected_repairs,
        *unrepairable_emails,
    ]
    suggestions_df = suggest_emails(
        make_df(spark, [(email,) for email in emails], "email string")
    )
    assert to_multiset(suggestions_df) == to_multiset(
        (email, 1, *repair) for email, repair in expected_repairs.items()
    )


def test_repaired_records_pass_cleaning_without_id_collisions(spark):
    records = [
        raw_record("1"),
        raw_record("1", hire_date="25.12.2019"),
        raw_record("E-1"),
        raw_record("E-2"),
        raw_record("2.0"),
        raw_record("3.5"),
        raw_record("4", hire_date="03/04/2020"),
        raw_record("5", hire_date="25.12.2030"),
        raw_record("E-6", email="six@@example.com"),
        raw_record("7", email="seven@example.com", hire_date="25.12.2019"),
    ]
    repaired_df = repair_records(make_df(spark, records, RAW_SCHEMA), AS_OF)
    assert repaired_df.where("clash IS NOT NULL").isEmpty()
    assert sorted(
        repaired_df.select(
            "employee_id", "email", "hire_date", "reason", "repaired_fields"
        ).collect()
    ) == [
        ("6", "six@example.com", "2020-01-01", "bad_employee_id", "employee_id,email"),
        ("7", "seven@example.com", "2019-12-25", "future_hire_date", "hire_date"),
    ]
    assert clean_extract(repaired_df, AS_OF).count() == 2


def test_misspelled_category_is_matched_only_within_its_column(spark):
    rows = [("Logistics", "Inactive")] * 20 + [
        (" logistcs", "in-active"),
        ("inactiv", None),
    ]
    suggestions_df = suggest_categories(
        make_df(spark, rows, "department string, status string")
    )
    suggestions = {row.spelling: row.suggestion for row in suggestions_df.collect()}
    assert suggestions == {"in-active": "inactive", "logistcs": "logistics"}


def test_suggests_unit_conversion_for_salary_outliers(spark):
    salaries = [*range(50_000, 70_000, 500), 5000, 30, 6_000_000, 120_000, 0, -60_000]
    rows = [
        (employee_id, "Clerk", Decimal(salary))
        for employee_id, salary in enumerate(salaries)
    ]
    suggestions_df = suggest_salaries(
        make_df(
            spark, rows, "employee_id bigint, job_title string, salary decimal(10,2)"
        )
    )
    assert sorted(
        suggestions_df.select("salary", "unit", "suggested_salary").collect()
    ) == [
        (30, "hourly", 62_400),
        (5000, "monthly", 60_000),
        (6_000_000, "cents", 60_000),
    ]


def test_flags_repairs_that_cause_unique_key_conflicts(spark, any_size):
    records = [
        raw_record("1"),
        raw_record("01", email="other@@example.com"),
        raw_record("2", email="ADA1@@example.com"),
        raw_record("E-3", email="desk@example.com"),
        raw_record("E-4", email="desk@example.com"),
        raw_record("E-5"),
    ]
    conflicts_df = repair_records(make_df(spark, records, RAW_SCHEMA), AS_OF).select(
        "employee_id", "clash"
    )
    assert dict(conflicts_df.collect()) == {
        "01": "employee_id",
        "2": "email",
        "3": "email",
        "4": "email",
        "5": None,
    }


def test_category_suggestions_skip_short_and_known_values_and_prefer_closest_match(
    spark,
):
    common_rows = (
        [("IT", "Active")] * 60
        + [("HR", None), ("Stores", None)] * 20
        + [("Sports", None)] * 40
    )
    rare_rows = [
        ("QA", "Inactive"),
        ("PR", None),
        ("Spores", None),
        ("Storts", None),
        ("Stors", None),
    ]
    suggestions_df = suggest_categories(
        make_df(spark, common_rows + rare_rows, "department string, status string")
    )
    suggestions = {row.spelling: row.suggestion for row in suggestions_df.collect()}
    assert suggestions == {"spores": "sports", "storts": "sports", "stors": "stores"}


def test_email_repair_handles_long_domains(spark):
    domain = "x" * 400 + ".com"
    emails_df = make_df(
        spark, zip([f"someone@{domain}"] * 20 + [f"ada{domain}"]), "email string"
    )
    assert [row.repaired_email for row in suggest_emails(emails_df).collect()] == [
        f"ada@{domain}"
    ]
