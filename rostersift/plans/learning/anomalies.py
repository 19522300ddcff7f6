"""Detect contextual anomalies: records whose values are individually valid but unusual in combination.

Each record is scored on several facets. A facet is a value within a context, such as salary given job title.
Its surprisal is the log-likelihood ratio of the context's typical value to the record's value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    regexp_substr,
    sqrt,
    trim,
    when,
)

from rostersift.functions.conditions import any_of, explode_rows, first_matching_label
from rostersift.functions.dates import whole_years, years_until
from rostersift.functions.text import folded
from rostersift.operators.skew import (
    HotKeys,
    find_hot_keys_from_counts,
    fits_broadcast,
    skew_join,
)
from rostersift.plans.audit.plausibility import plausibility_checks
from rostersift.plans.schema import TARGET_RULES
from rostersift.workspace import materialize

OUTPUT_COLUMNS = (
    "employee_id",
    "job_title",
    "department",
    "state",
    "zip_code",
    "salary",
    "birth_date",
    "hire_date",
)
# Measures are modeled with Student's t distribution, whose heavy tails keep one high value from dominating the score.
DEGREES_OF_FREEDOM = 4
# Interquartile range of that distribution, in units of its scale.
IQR_SCALE_FACTOR = 1.48
# Minimum scale, in bins, so that small deviations score low even when all other values are equal.
MIN_SCALE = 3

_CONTEXT_KEYS = ["facet", "context"]
_CELL_KEYS = [*_CONTEXT_KEYS, "value"]


class Facet(NamedTuple):
    """A value and the context it is scored in. Measures are integer bin indices; other values are categorical."""

    value: Column
    context: Column
    is_measure: bool = False


def build_facets(as_of: date) -> dict[str, Facet]:
    """Return the facets to score, keyed by name.

    Salary is binned in 2% increments. Tenure is binned by its square root, since long tenure is naturally rare.
    """
    job_title = folded(col("job_title"))
    age = whole_years(col("birth_date"), as_of)
    tenure_bin = floor(10 * sqrt(years_until(col("hire_date"), as_of)))
    return {
        "pay_for_job": Facet(floor(log(1.02, "salary")), job_title, is_measure=True),
        "age_for_job": Facet(age, job_title, is_measure=True),
        "service_for_age": Facet(tenure_bin, floor(age / 5), is_measure=True),
        "department_for_job": Facet(folded(col("department")), job_title),
        "state_for_zip": Facet(
            folded(col("state")), regexp_substr(trim("zip_code"), lit("^[0-9]{5}"))
        ),
    }


def score_anomalies(employees: DataFrame, as_of: date) -> DataFrame:
    """Score and rank distinct records that pass all declared and plausibility rules. Rank 1 is the most anomalous.

    ``anomaly_score`` is the sum of the facet surprisals, and ``main_reason`` names the highest-scoring
    facet. Missing values score zero, and a context with few rows cannot produce a high surprisal.
    """
    rule_sets = (
        plausibility_checks(as_of),
        TARGET_RULES.null_tests(),
        TARGET_RULES.length_tests(),
    )
    valid_rows = employees.where(
        ~any_of(violation for checks in rule_sets for violation in checks.values())
    )
    facets = build_facets(as_of)
    facet_keys = {
        name: {
            "context": facet.context.cast("string"),
            "value": facet.value.cast("string"),
        }
        for name, facet in facets.items()
    }
    facet_values = valid_rows.select(
        explode_rows(
            {"facet": name, **join_keys} for name, join_keys in facet_keys.items()
        )
    )
    surprisals = _compute_surprisal(
        facet_values,
        measures=[name for name, facet in facets.items() if facet.is_measure],
    )

    records = materialize(valid_rows.select(*OUTPUT_COLUMNS).distinct())
    for name, join_keys in facet_keys.items():
        facet_scores = surprisals.where(col("facet") == name)
        # The facet's counts are already the join key frequencies, so finding hot keys needs no extra scan.
        hot_keys = (
            HotKeys()
            if fits_broadcast(facet_scores)
            else find_hot_keys_from_counts(facet_scores, list(join_keys))
        )
        lookup = facet_scores.select(*join_keys, col("surprise").alias(name))
        records = skew_join(
            records.withColumns(join_keys), lookup, list(join_keys), "left", hot_keys
        ).drop(*join_keys)
    records = records.fillna(0, list(facets))
    max_score = greatest(*facets)
    scored = records.select(
        *OUTPUT_COLUMNS,
        sum(map(col, facets)).cast("double").alias("anomaly_score"),
        when(
            max_score > 0,
            first_matching_label({name: col(name) == max_score for name in facets}),
        ).alias("main_reason"),
    )
    return _rank_by_score(materialize(scored))


def _compute_surprisal(facet_values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the surprisal (``surprise``) of each value in each context.

    A measure has fewer than 1,200 bins, which bounds the cost of computing exact quartiles.
    """
    counts = materialize(facet_values.groupBy(*_CELL_KEYS).count()).dropna()
    bin_index = when(col("facet").isin(*measures), col("value").cast("double"))
    context_stats = counts.groupBy(*_CONTEXT_KEYS).agg(
        F.max("count").alias("usual_count"),
        percentile(bin_index, [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
    )

    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    scaled_deviation = (bin_index - median) / greatest(
        (q3 - q1) / IQR_SCALE_FACTOR, lit(MIN_SCALE)
    )
    numeric_surprisal = (
        (DEGREES_OF_FREEDOM + 1) / 2 * log1p(scaled_deviation**2 / DEGREES_OF_FREEDOM)
    )
    categorical_surprisal = log(col("usual_count") / col("count"))
    surprisal = coalesce(numeric_surprisal, categorical_surprisal).cast("decimal(5,2)")
    return materialize(
        skew_join(counts, context_stats, _CONTEXT_KEYS).select(
            *_CELL_KEYS, "count", surprisal.alias("surprise")
        )
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank records by descending score using cumulative counts per score.

    Scores have two decimal places and stay below 220, which bounds the size of the window and the broadcast.
    """
    higher_count = F.sum("count").over(Window.orderBy(desc("anomaly_score"))) - col(
        "count"
    )
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", (higher_count + 1).alias("anomaly_rank"))
    )
    return scored.join(broadcast(ranks), "anomaly_score").select(
        *scored.columns, "anomaly_rank"
    )
