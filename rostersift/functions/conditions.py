"""Helpers for converting named conditions into labels, counts and rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, count_if, inline, lit, struct, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. The result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its name when true and null otherwise."""
    return [when(condition, name) for name, condition in conditions.items()]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*matching_labels(conditions))


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per condition that counts matching rows, aliased to the condition's name."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def explode_rows(rows: Iterable[Mapping[str, Column | str | int | None]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to expressions or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))
