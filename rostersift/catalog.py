"""Registry of dataset queries, keyed by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rostersift.plans.audit import queries as audit
from rostersift.plans.changes import queries as changes
from rostersift.plans.cleaning import queries as cleaning
from rostersift.plans.hierarchy import queries as hierarchy
from rostersift.plans.identity import queries as identity
from rostersift.plans.learning import queries as learning
from rostersift.plans.loading import queries as loading
from rostersift.plans.profiling import queries as profiling
from rostersift.plans.repairs import queries as repairs
from rostersift.plans.workforce import queries as workforce
from rostersift.streaming import queries as streaming

SUBJECTS = (
    cleaning,
    loading,
    audit,
    profiling,
    repairs,
    changes,
    workforce,
    hierarchy,
    identity,
    learning,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in SUBJECTS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
