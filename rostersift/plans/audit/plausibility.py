"""Record-level plausibility checks and sampling for manual review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, greatest, lit

from rostersift.functions.conditions import matching_labels
from rostersift.functions.dates import whole_years
from rostersift.functions.numbers import ceiling_percent
from rostersift.operators.sampling import stratified_sample
from rostersift.plans.audit.reports import PREVIEW_COLUMNS

# Minimum and maximum expected employee age, inclusive.
WORKING_AGE_RANGE = (22, 65)


def plausibility_checks(as_of: date) -> dict[str, Column]:
    """Return each rule's violation predicate for typed records. Age is recomputed, as the stored value may be stale."""
    return {
        "age_range": ~whole_years(col("birth_date"), as_of).between(*WORKING_AGE_RANGE),
        "future_hire": col("hire_date") > lit(as_of),
        "hired_before_birth": col("hire_date") < col("birth_date"),
        "salary_not_positive": col("salary") <= 0,
    }


def find_implausible_records(employees: DataFrame, as_of: date) -> DataFrame:
    """Return one row per record and violated ``rule``. Null inputs do not count as violations."""
    rule = explode(array(*matching_labels(plausibility_checks(as_of)))).alias("rule")
    return employees.select(
        "employee_id", rule, "birth_date", "hire_date", "salary"
    ).where("rule IS NOT NULL")


def sample_departments(
    employees: DataFrame, seed: int = 0, percent: int = 1, min_rows: int = 5
) -> DataFrame:
    """Sample ``percent`` of each department, with at least ``min_rows`` where available. Deterministic per seed."""
    preview_columns = [name for name in PREVIEW_COLUMNS if name != "department"]
    sampled = stratified_sample(
        employees.select("department", *preview_columns),
        ["department"],
        size=lambda row_count: greatest(
            lit(min_rows), ceiling_percent(row_count, percent)
        ),
        seed=seed,
    )
    return sampled.select(
        "department", col("stratum_rows").alias("department_rows"), *preview_columns
    )
