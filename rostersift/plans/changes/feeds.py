"""Delivery and data quality metrics for source system update feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    sqrt,
    to_date,
    unix_date,
)

from rostersift.functions.conditions import conditional_counts
from rostersift.functions.dates import sorts_after
from rostersift.functions.text import is_blank, is_email
from rostersift.operators.ordered import min_after, with_running_aggregates
from rostersift.operators.sketches import approx_trailing_distinct
from rostersift.operators.skew import find_hot_keys
from rostersift.plans.changes.history import select_updates_with_id
from rostersift.plans.cleaning.fields import select_cleaned

LATE_AFTER_SECONDS = 24 * 60 * 60


def measure_feed_lateness(
    updates: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count redelivered, late and out-of-order updates per source system.

    An update is out of order if it arrived after a newer update for the same employee.
    """
    order_columns = ["changed_at", "received_at", "update_id"]
    deliveries = select_cleaned(updates, "employee_id", "source_system", *order_columns)
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        count("*").alias("deliveries")
    )
    # With this ordering, a subsequent row that arrived strictly earlier must have a strictly later event time.
    with_successor_arrival = with_running_aggregates(
        deduplicated,
        ["employee_id"],
        order_columns,
        find_hot_keys(deliveries, ["employee_id"]),
        successor_arrival=min_after(col("received_at")),
    )
    # Unlike timestampdiff, subtraction is independent of the session time zone.
    delay_seconds = floor(
        (col("received_at") - col("changed_at")).cast("decimal(20,6)")
    ).cast("bigint")
    is_out_of_order = col("employee_id").isNotNull() & (
        col("successor_arrival") < col("received_at")
    )
    return with_successor_arrival.groupBy("source_system").agg(
        count("*").alias("updates"),
        (F.sum("deliveries") - count("*")).alias("redeliveries"),
        count_if(delay_seconds > late_after_seconds).alias("late"),
        count_if(is_out_of_order).alias("out_of_order"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def estimate_changed_employees(
    updates: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate daily and rolling distinct counts of updated employees per source system."""
    changes = select_updates_with_id(updates, "source_system").withColumn(
        "change_day", to_date("changed_at")
    )
    estimates = approx_trailing_distinct(
        changes, ["source_system"], "change_day", "employee_id", trailing_days
    )
    return estimates.withColumnsRenamed(
        {"on_day": "day_employees", "trailing": "trailing_employees"}
    )


def count_daily_defects(updates: DataFrame, as_of: date) -> DataFrame:
    """Count ``deliveries`` and each defect type per change date and source system. Supports streaming input."""
    defect_conditions = {
        "invalid_emails": ~is_email(col("email")),
        "future_hire_dates": sorts_after(col("hire_date"), as_of),
        "missing_ids": is_blank(col("employee_id")),
        "missing_salaries": is_blank(col("salary")),
    }
    return updates.groupBy(
        to_date("changed_at").alias("change_day"), "source_system"
    ).agg(count("*").alias("deliveries"), *conditional_counts(defect_conditions))


def mark_spikes(
    daily_counts: DataFrame,
    baseline_days: int = 28,
    min_ratio: float = 1.5,
    min_z_score: float = 3,
) -> DataFrame:
    """Flag spikes in `count_daily_defects` output against each system's totals for the preceding ``baseline_days``.

    ``is_spike`` is true if a count is at least ``min_ratio`` times the count expected at the baseline rate
    and its z-score is at least ``min_z_score``. The z-score uses a variance-stabilizing transform: twice
    the square root of a Poisson count has a standard deviation of about one.
    """
    counts = daily_counts.unpivot(
        ["change_day", "source_system", "deliveries"], None, "defect", "defects"
    )
    window = Window.partitionBy("source_system", "defect").orderBy(
        unix_date("change_day")
    )
    metrics = ("defects", "deliveries")
    baseline_totals = (
        F.sum(name).over(window.rangeBetween(-baseline_days, -1)).alias(f"usual_{name}")
        for name in metrics
    )
    with_baseline = counts.select(
        "change_day", "source_system", "defect", *metrics, *baseline_totals
    )

    # Add-one smoothing keeps the expected rate above zero when the baseline has no defects.
    expected = (
        (col("usual_defects") + 1) / (col("usual_deliveries") + 1) * col("deliveries")
    )
    z_score = 2 * (sqrt("defects") - sqrt(expected))
    is_spike = (col("defects") >= min_ratio * expected) & (z_score >= min_z_score)
    return with_baseline.withColumn("is_spike", coalesce(is_spike, lit(False)))
