"""Reporting hierarchy jobs for the dataset's tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.hierarchy.lines import (
    find_invalid_managers,
    find_cycles,
    propose_managers,
    aggregate_subordinates,
    trace_reporting_chains,
)
from rostersift.plans.schema import AS_OF, CURRENT_EXTRACT, STORED
from rostersift.workspace import frees_steps


@frees_steps
def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reporting chain to its root, flagging broken chains and cycles."""
    return trace_reporting_chains(STORED.read(spark, data_dir))


@frees_steps
def manager_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who directly or indirectly manage themselves, grouped by cycle."""
    return find_cycles(STORED.read(spark, data_dir))


@frees_steps
def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll across each manager's direct and indirect reports."""
    return aggregate_subordinates(STORED.read(spark, data_dir))


@frees_steps
def nearest_active_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new manager for active employees whose current manager has left or is inactive."""
    return propose_managers(STORED.read(spark, data_dir))


@frees_steps
def manager_reference_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the extract's clean employees whose manager is unknown, terminated, rejected or themselves."""
    return find_invalid_managers(CURRENT_EXTRACT.read(spark, data_dir), as_of)
