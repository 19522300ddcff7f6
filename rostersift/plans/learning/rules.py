"""Infer data quality rules from one raw extract and validate another against them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log10,
    percentile_approx,
    trim,
    when,
)

from rostersift.functions.conditions import explode_rows, first_matching_label
from rostersift.functions.dates import to_day
from rostersift.functions.numbers import percentage, to_integer, to_money
from rostersift.functions.text import folded, is_blank, to_email
from rostersift.operators.profile import unpivot_columns
from rostersift.operators.sketches import frequent_values
from rostersift.sources.constants import constant_rows

# Parser for each type. "digits" is for codes whose leading zeros matter, such as postal codes.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "digits": lambda text: when(text.rlike(r"^ *[0-9]+ *\z"), trim(text)),
    "integer": to_integer,
    "date": to_day,
    "amount": to_money,
    "email": to_email,
}
# The baseline extract is dirty too, so a rule is proposed if at most this fraction of it violates the rule.
VIOLATION_TOLERANCES = {
    "type": 0.1,
    "required": 0.02,
    "max_length": 0.005,
    "range": 0.01,
    "allowed_values": 0.03,
}
LEADING_ZERO_SHARE = 0.02
WIDTH_HEADROOM = 1.25
MIN_ALLOWED_SHARE = 0.003

REPORT_SCHEMA = (
    "column_name string, rule string, expectation string, prior_violations bigint, prior_pct decimal(4,1), "
    "current_violations bigint, current_pct decimal(4,1), holds boolean"
)


@dataclass(frozen=True)
class Rule:
    """An inferred data quality rule for a raw column.

    ``kind`` is a key of `VIOLATION_TOLERANCES`, and ``read_as`` is a key of `TYPE_PARSERS`.
    """

    column: str
    kind: str
    values: tuple[Any, ...] = ()
    read_as: str | None = None

    def describe(self) -> str:
        """Return a human-readable description of what the rule expects."""
        if self.kind == "range":
            return "{} to {}".format(*self.values)
        return ", ".join(map(str, self.values)) or self.read_as or "not blank"

    def is_broken(self) -> Column:
        """Return whether a row violates the rule. Blank values violate only ``required``."""
        text = col(self.column)
        match self.kind:
            case "required":
                return is_blank(text)
            case "type":
                return ~is_blank(text) & TYPE_PARSERS[self.read_as](text).isNull()
            case "max_length":
                return F.length(trim(text)) > self.values[0]
            case "range":
                return ~TYPE_PARSERS[self.read_as](text).between(*self.values)
            case "allowed_values":
                return ~folded(text).isin(*self.values)
        raise ValueError(f"Unknown kind of rule: {self.kind}")


def learn_rules(raw: DataFrame) -> list[Rule]:
    """Infer required columns, types, maximum lengths, ranges and allowed values for a table of string columns.

    Spark aggregates every column into bounded-size summaries, from which the rules are derived.
    """
    type_counts = defaultdict(Counter)
    length_counts = defaultdict(Counter)
    for column, value_type, length, count in _profile_types_and_lengths(raw).collect():
        type_counts[column][value_type] += count
        length_counts[column][length] += count
    non_blank_counts = {
        column: counts.total() - counts["blank"]
        for column, counts in type_counts.items()
        if counts.total() > counts["blank"]
    }
    types = {
        column: _infer_type(type_counts[column], non_blank_counts[column])
        for column in non_blank_counts
    }

    rules = [
        Rule(column, "type", read_as=type_name)
        for column, type_name in types.items()
        if type_name
    ]
    for column in non_blank_counts:
        if (
            type_counts[column]["blank"]
            <= type_counts[column].total() * VIOLATION_TOLERANCES["required"]
        ):
            rules.append(Rule(column, "required"))
        length = _infer_max_length(length_counts[column])
        if types[column] in (None, "digits", "email") and length > 0:
            rules.append(
                Rule(column, "max_length", (math.floor(length * WIDTH_HEADROOM),))
            )
    rules += _infer_range_rules(
        raw,
        {
            column: type_name
            for column, type_name in types.items()
            if type_name in ("amount", "date")
        },
    )
    rules += _infer_allowed_value_rules(
        raw,
        {
            column: non_blank_counts[column]
            for column, type_name in types.items()
            if not type_name
        },
    )
    return sorted(rules, key=lambda rule: (raw.columns.index(rule.column), rule.kind))


def compare_rules(
    rules: Sequence[Rule],
    prior: DataFrame,
    current: DataFrame,
    tolerance_pct: float = 1.0,
) -> DataFrame:
    """Report each rule's violation count and rate in both extracts.

    A rule ``holds`` unless its rate increased by more than ``tolerance_pct`` percentage points.
    """
    if not rules:
        return constant_rows(prior.sparkSession, [], REPORT_SCHEMA)
    combined = prior.withColumn("_side", lit("prior")).unionByName(
        current.withColumn("_side", lit("current"))
    )
    violation_counts = array(*(count_if(rule.is_broken()) for rule in rules))
    counts = combined.groupBy("_side").agg(
        F.count("*").alias("rows"), violation_counts.alias("broken")
    )
    rule_results = explode_rows(
        {
            "column_name": rule.column,
            "rule": rule.kind,
            "expectation": rule.describe(),
            "count": col("broken")[index],
        }
        for index, rule in enumerate(rules)
    )
    metrics = []
    for side in ("prior", "current"):
        violations, row_count = (
            F.sum(when(col("_side") == side, col(name))) for name in ("count", "rows")
        )
        metrics += [
            violations.alias(f"{side}_violations"),
            percentage(violations, row_count).alias(f"{side}_pct"),
        ]
    report = (
        counts.select("_side", "rows", rule_results)
        .groupBy("column_name", "rule", "expectation")
        .agg(*metrics)
    )
    return report.withColumn(
        "holds", col("current_pct") - col("prior_pct") <= tolerance_pct
    )


def _profile_types_and_lengths(raw: DataFrame) -> DataFrame:
    """Count each column's values by the narrowest type they parse as and by length.

    Lengths are rounded up to three significant digits, which limits the result to a few thousand rows.
    """
    value = col("value")
    parses_as = {
        name: parser(value).isNotNull() for name, parser in TYPE_PARSERS.items()
    }
    numeric_checks = {
        "zero_led": value.rlike(r"^0[0-9]+\z"),
        **{name: parses_as[name] for name in ("integer", "date", "amount")},
    }
    value_type = (
        when(is_blank(value), "blank")
        .when(value.contains("@"), when(parses_as["email"], "email"))
        .when(~value.rlike("[a-zA-Z]{2}"), first_matching_label(numeric_checks))
    )
    length = coalesce(F.length(trim(value)), lit(0))
    bucket_size = F.pow(lit(10), floor(log10(greatest(length, lit(100)))) - 2)
    rounded_length = (ceil(length / bucket_size) * bucket_size).cast("bigint")
    return (
        unpivot_columns(raw).groupBy("column_name", value_type, rounded_length).count()
    )


def _infer_type(type_counts: Counter, non_blank_count: int) -> str | None:
    integer_count = type_counts["integer"] + type_counts["zero_led"]
    parseable_counts = {
        "digits": (
            integer_count
            if type_counts["zero_led"] >= non_blank_count * LEADING_ZERO_SHARE
            else 0
        ),
        "integer": integer_count,
        "amount": integer_count + type_counts["amount"],
        "date": type_counts["date"],
        "email": type_counts["email"],
    }
    return next(
        (
            name
            for name, count in parseable_counts.items()
            if count >= non_blank_count * (1 - VIOLATION_TOLERANCES["type"])
        ),
        None,
    )


def _infer_max_length(length_counts: Counter) -> int:
    required_count = length_counts.total() * (1 - VIOLATION_TOLERANCES["max_length"])
    cumulative_counts = accumulate(
        length_counts[length] for length in sorted(length_counts)
    )
    return next(
        length
        for length, count in zip(sorted(length_counts), cumulative_counts, strict=True)
        if count >= required_count
    )


def _infer_range_rules(raw: DataFrame, types: Mapping[str, str]) -> Iterator[Rule]:
    if not types:
        return
    quantiles = [
        VIOLATION_TOLERANCES["range"] / 2,
        1 - VIOLATION_TOLERANCES["range"] / 2,
    ]
    parsed = raw.select(
        *(
            TYPE_PARSERS[type_name](col(column)).alias(column)
            for column, type_name in types.items()
        )
    )
    bounds = parsed.agg(
        *(percentile_approx(column, quantiles).alias(column) for column in types)
    ).first()
    for column, type_name in types.items():
        if bounds[column]:
            yield Rule(column, "range", tuple(bounds[column]), type_name)


def _infer_allowed_value_rules(
    raw: DataFrame, non_blank_counts: Mapping[str, int]
) -> Iterator[Rule]:
    if not non_blank_counts:
        return
    counts_by_column = defaultdict(Counter)
    normalized = raw.select(
        *(folded(col(column)).alias(column) for column in non_blank_counts)
    )
    for column, value, count in frequent_values(
        normalized, MIN_ALLOWED_SHARE
    ).collect():
        counts_by_column[column][value] = count
    for column, value_counts in counts_by_column.items():
        if value_counts.total() >= non_blank_counts[column] * (
            1 - VIOLATION_TOLERANCES["allowed_values"]
        ):
            yield Rule(column, "allowed_values", tuple(sorted(value_counts)))
