"""Compare two full extracts after cleaning, so that formatting differences are not reported as changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rostersift.operators.compare import (
    diff_by_key,
    compute_distribution_drift,
    fingerprint,
)
from rostersift.plans.cleaning.jobs import LoadMismatchError
from rostersift.plans.schema import RAW_FIELDS
from rostersift.sources.tables import FolderTable
from rostersift.workspace import materialize

DRIFT_COLUMNS = ("department", "status", "salary_band", "state", "email_domain")


def apply_differences(current: DataFrame, target: FolderTable) -> DataFrame:
    """Sync ``target`` with ``current`` by merging only the changed rows, and return the diff.

    Both must be cleaned with the same as-of date, so that the compared columns determine the derived
    ones. Raises `LoadMismatchError` if the table does not match ``current`` after the merge.
    """
    current = materialize(current)
    changes = materialize(
        diff_by_key(
            target.read().select(*RAW_FIELDS),
            current.select(*RAW_FIELDS),
            "employee_id",
        )
    )
    target.merge(
        current.join(changes, "employee_id", "left_semi"),
        ["employee_id"],
        deleted=changes.where("change = 'removed'"),
    )
    if fingerprint(target.read()) != fingerprint(current):
        raise LoadMismatchError(
            f"{target.path} differs from the current extract after the changes were applied."
        )
    return changes


def measure_drift(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Measure distribution drift in each of the `DRIFT_COLUMNS` between two cleaned extracts."""
    return compute_distribution_drift(
        prior.select(*DRIFT_COLUMNS), current.select(*DRIFT_COLUMNS)
    )
