"""Audit queries for the dataset's stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from rostersift.operators.sketches import approx_percentiles
from rostersift.plans.audit.plausibility import (
    find_implausible_records,
    sample_departments,
)
from rostersift.plans.cleaning.extract import clean_extract, nullify_fields_after
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT, STORED, TARGET_RULES
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps


def plausibility_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return records with an implausible age, hire date or salary."""
    return find_implausible_records(STORED.read(spark, data_dir), as_of)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of age, tenure and salary in one pass."""
    measures = [
        col(name).cast("decimal(12,2)") for name in ("age", "tenure_years", "salary")
    ]
    return approx_percentiles(
        STORED.read(spark, data_dir).select(*measures), [1, 5, 25, 50, 75, 95, 99]
    )


@frees_steps
def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% sample per department (at least five rows where available) for manual review."""
    return sample_departments(STORED.read(spark, data_dir), seed)
