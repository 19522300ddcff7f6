"""Headcount, pay and hiring metrics. Rows are not deduplicated, and null is treated as a separate category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
    lower,
    trim,
    year,
)

from rostersift.functions.conditions import first_matching_label
from rostersift.functions.numbers import PAYROLL_TYPE, percentage, rounded_ratio
from rostersift.operators.quantiles import nearest_rank_percentiles
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.fields import ACTIVE
from rostersift.workspace import materialize

CUBE_DIMENSIONS = ("department", "status", "salary_band")


def build_cube(employees_df: DataFrame) -> DataFrame:
    """Compute headcount, payroll, mean age and mean tenure for every grouping set of the three dimensions.

    ``level`` has a bit set for each rolled-up dimension, which distinguishes a subtotal from a real
    null. The input is pre-aggregated so that the cube's eightfold expansion applies to totals, not raw rows.
    """
    preaggregated_df = employees_df.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("headcount"),
        *(F.sum(name).alias(name) for name in ("salary", "age", "tenure_years")),
        count("age").alias("ages"),
        count("tenure_years").alias("tenures"),
    )
    measures = {
        "headcount": F.sum("headcount"),
        "payroll": F.sum("salary").cast(PAYROLL_TYPE),
        "avg_age": rounded_ratio(F.sum("age"), F.sum("ages")).cast("decimal(11,1)"),
        "avg_tenure": rounded_ratio(F.sum("tenure_years"), F.sum("tenures")).cast(
            "decimal(3,1)"
        ),
    }
    level = grouping_id().cast("int").alias("level")
    cube_df = preaggregated_df.cube(*CUBE_DIMENSIONS).agg(
        level, *(measure.alias(name) for name, measure in measures.items())
    )
    return cube_df.select("level", *CUBE_DIMENSIONS, *measures)


def compute_salary_percentiles(employees_df: DataFrame) -> DataFrame:
    """Compute the salary count and five exact nearest-rank percentiles per department."""
    percentiles = {f"p{percent}": percent for percent in (10, 25, 50, 75, 90)}
    percentiles_df = nearest_rank_percentiles(
        employees_df, ["department"], "salary", percentiles
    )
    return percentiles_df.withColumnRenamed("value_count", "salaries")


def find_salary_outliers(employees_df: DataFrame, min_job_rows: int = 5) -> DataFrame:
    """Return salaries more than 1.5 interquartile ranges (IQR) below Q1 or above Q3 for their job title."""
    salaries_df = employees_df.select(
        "employee_id", lower(trim("job_title")).alias("job"), "salary"
    )
    salaries_df = salaries_df.where("job IS NOT NULL AND salary IS NOT NULL")
    quartiles_df = nearest_rank_percentiles(
        salaries_df, ["job"], "salary", {"q1": 25, "q3": 75}
    )
    quartiles_df = materialize(quartiles_df.where(col("value_count") >= min_job_rows))
    joined_df = skew_join(salaries_df, quartiles_df, ["job"]).select(
        *salaries_df.columns, "q1", "q3"
    )
    return joined_df.withColumn("side", classify_outlier(col("salary"))).where(
        "side IS NOT NULL"
    )


def classify_outlier(amount: Column) -> Column:
    """Return ``low`` or ``high`` for an amount more than 1.5 IQR outside the row's ``q1`` and ``q3``, else null."""
    margin = expr("1.5 * (q3 - q1)")
    return first_matching_label(
        {"low": amount < col("q1") - margin, "high": amount > col("q3") + margin}
    )


def count_hires_by_year(employees_df: DataFrame, as_of: date) -> DataFrame:
    """Return the hire count, active count and running total for each department and year with hires."""
    hired_df = employees_df.where(col("hire_date") <= lit(as_of))
    cohorts_df = hired_df.groupBy(
        "department", year("hire_date").alias("hire_year")
    ).agg(
        count("*").alias("hires"),
        count_if(col("status") == ACTIVE).alias("still_active"),
    )
    return cohorts_df.select(
        "*",
        percentage(col("still_active"), col("hires")).alias("active_pct"),
        F.sum("hires")
        .over(Window.partitionBy("department").orderBy("hire_year"))
        .alias("hires_to_date"),
    )
