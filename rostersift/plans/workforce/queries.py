"""Workforce statistics on the dataset's stored table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.schema import AS_OF, STORED
from rostersift.plans.workforce.deidentify import publish_deidentified
from rostersift.plans.workforce.statistics import (
    build_cube,
    count_hires_by_year,
    find_salary_outliers,
    compute_salary_percentiles,
)
from rostersift.sources.exports import Export
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.rostersift.export.secret"
STAND_IN_SECRET = "stand-in for sample data"


def workforce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount, pay, age and tenure by department, status and salary band, with all subtotals."""
    return build_cube(STORED.read(spark, data_dir))


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles per department."""
    return compute_salary_percentiles(STORED.read(spark, data_dir))


@frees_steps
def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag salary outliers within each job title, such as monthly or mistyped amounts."""
    return find_salary_outliers(STORED.read(spark, data_dir))


def hiring_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count hires per department and year, with a running total and the number still active."""
    return count_hires_by_year(STORED.read(spark, data_dir), as_of)


def deidentified_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export the table for analysts, with pseudonymized IDs and at least five employees per quasi-identifier group."""
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so the pseudonyms protect nobody; use them only on sample data",
            SECRET_SETTING,
        )
    warehouse = Warehouse(spark, output)
    export = Export(spark, warehouse.folder("employees_deidentified"))
    report = warehouse.table("release_report")
    publish_deidentified(
        STORED.read(spark, data_dir), export, report, secret or STAND_IN_SECRET
    )
    return export.read()
