"""Employee history derived from the update log. Results are independent of arrival order and duplicate deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    last_day,
    lead,
    lit,
    make_date,
    nullif,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)
from pyspark.sql.types import DateType, StringType

from rostersift.functions.conditions import any_of, conditional_counts
from rostersift.functions.numbers import PAYROLL_TYPE
from rostersift.functions.text import category
from rostersift.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from rostersift.operators.skew import find_hot_keys
from rostersift.plans.changes.upsert import UPDATE_ORDER, latest_per
from rostersift.plans.cleaning.fields import (
    STATUSES,
    TERMINATED,
    cleaned,
    select_cleaned,
)
from rostersift.plans.schema import CLEAN_SCHEMA

TRACKED_FIELDS = ("department", "job_title", "salary", "manager_id", "status")
GOLDEN_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "department",
    "salary",
    "manager_id",
    "birth_date",
)

_EMPLOYEE_KEY = ("employee_id",)
_EVENT_TIME_ORDER = ("changed_at",)


def select_updates_with_id(updates: DataFrame, *fields: str | Column) -> DataFrame:
    """Select the cleaned ID, ordering columns and ``fields`` from updates with a parseable ``employee_id``."""
    return select_cleaned(updates, "employee_id", *UPDATE_ORDER, *fields).where(
        "employee_id IS NOT NULL"
    )


def build_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change to the tracked fields.

    Each version is valid until the next begins. If an employee's updates share an event time, only the last is used.
    """
    valid_updates = select_updates_with_id(updates, *TRACKED_FIELDS)
    event_keys = [*_EMPLOYEE_KEY, *_EVENT_TIME_ORDER]
    hot_keys = find_hot_keys(valid_updates, _EMPLOYEE_KEY)
    states = latest_per(valid_updates, event_keys).select(
        *event_keys, struct(*TRACKED_FIELDS).alias("state")
    )
    with_previous = with_running_aggregates(
        states,
        _EMPLOYEE_KEY,
        _EVENT_TIME_ORDER,
        hot_keys,
        previous=max_before(struct(*_EVENT_TIME_ORDER, "state")),
    )
    changes = with_previous.where("state IS DISTINCT FROM previous.state").drop(
        "previous"
    )

    prior_count = sum_before(lit(1))
    valid_to = min_after(col("changed_at"))
    versions = with_running_aggregates(
        changes,
        _EMPLOYEE_KEY,
        _EVENT_TIME_ORDER,
        hot_keys,
        earlier=prior_count,
        valid_to=valid_to,
    )
    version = expr("CAST(coalesce(earlier, 0) + 1 AS int) AS version")
    return versions.select(
        "employee_id",
        version,
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def count_movements(updates: DataFrame) -> DataFrame:
    """Count first appearances, transfers, terminations, rehires and salary changes per month and department.

    Missing or invalid values are forward-filled from the last valid value, so only changes between known
    values count. A transfer is counted in both departments; all other events are attributed to the
    employee's department after the update.
    """
    changes = _forward_fill_states(updates)
    current = col("state")
    previous = col("was")
    is_outbound = col("leaves")
    is_transfer = coalesce(current["department"] != previous["department"], lit(False))
    is_terminated = current["status"] == TERMINATED
    was_terminated = previous["status"] == TERMINATED
    movements = {
        "first_seen": previous.isNull(),
        "transfers_in": ~is_outbound & is_transfer,
        "transfers_out": is_outbound,
        "terminations": ~is_outbound & is_terminated & ~was_terminated,
        "rehires": ~is_outbound & was_terminated & ~is_terminated,
        "raises": ~is_outbound & (current["salary"] > previous["salary"]),
        "pay_cuts": ~is_outbound & (current["salary"] < previous["salary"]),
    }
    events = changes.withColumn(
        "leaves", explode(array_distinct(array(lit(False), is_transfer)))
    )
    month = trunc(to_date("changed_at"), "month").alias("month")
    department = (
        when(is_outbound, previous["department"])
        .otherwise(current["department"])
        .alias("department")
    )
    return (
        events.where(any_of(movements.values()))
        .groupBy(month, department)
        .agg(*conditional_counts(movements))
    )


def _forward_fill_states(updates: DataFrame) -> DataFrame:
    """Return the forward-filled ``state`` and the previous state (``was``) for each employee and event time."""
    field_exprs = {
        "department": nullif(cleaned("department"), lit("")),
        "salary": when(cleaned("salary") > 0, cleaned("salary")),
        "status": category(col("status"), STATUSES, trim=True),
    }
    valid_updates = select_updates_with_id(
        updates, *(value.alias(name) for name, value in field_exprs.items())
    )
    last_valid_aggs = {
        f"last_{name}": max_before(
            when(isnotnull(name), struct(*_EVENT_TIME_ORDER, name))
        )
        for name in field_exprs
    }
    deduplicated = latest_per(valid_updates, [*_EMPLOYEE_KEY, *_EVENT_TIME_ORDER])
    hot_keys = find_hot_keys(valid_updates, _EMPLOYEE_KEY)
    with_previous = with_running_aggregates(
        deduplicated,
        _EMPLOYEE_KEY,
        _EVENT_TIME_ORDER,
        hot_keys,
        seen=sum_before(lit(1)),
        **last_valid_aggs,
    )

    last_values = {name: col(f"last_{name}")[name] for name in field_exprs}
    previous = when(
        isnotnull("seen"),
        struct(*(value.alias(name) for name, value in last_values.items())),
    )
    current = struct(
        *(coalesce(name, value).alias(name) for name, value in last_values.items())
    )
    return with_previous.select(
        *_EVENT_TIME_ORDER, current.alias("state"), previous.alias("was")
    )


def assemble_golden_records(updates: DataFrame, as_of: date) -> DataFrame:
    """Return one row per employee with each field's latest value, ignoring nulls, empty strings and future dates."""

    def is_valid(name: str) -> Column:
        data_type = CLEAN_SCHEMA[name].dataType
        if isinstance(data_type, DateType):
            return col(name) <= lit(as_of)
        return (
            col(name) != ""
            if isinstance(data_type, StringType)
            else col(name).isNotNull()
        )

    valid_updates = select_updates_with_id(updates, *GOLDEN_FIELDS)
    latest_values = valid_updates.groupBy("employee_id").agg(
        *(
            F.max(when(is_valid(name), struct(*UPDATE_ORDER, name)))[name].alias(name)
            for name in GOLDEN_FIELDS
        )
    )
    # Aggregate separately, because a distinct count would shuffle the wide rows above twice.
    update_stats = valid_updates.groupBy("employee_id").agg(
        count_distinct("update_id").alias("updates"),
        F.max("changed_at").alias("last_changed_at"),
    )
    return latest_values.join(update_stats, "employee_id")


def headcount_by_month(updates: DataFrame, year: int) -> DataFrame:
    """Compute month-end headcount and payroll per department and status for the given year.

    Updates are first reduced to one state per employee and month, so each window partition has at most twelve rows.
    """
    change_year = F.year("changed_at")
    month = when(change_year < year, 1).otherwise(F.month("changed_at"))
    updates_to_year_end = select_updates_with_id(
        updates, "department", "status", "salary"
    ).where(change_year <= year)
    states = latest_per(
        updates_to_year_end.withColumn("month", month), ["employee_id", "month"]
    )

    valid_to_month = (
        lead("month", default=13).over(
            Window.partitionBy("employee_id").orderBy("month")
        )
        - 1
    )
    snapshots = states.withColumn("until", valid_to_month).withColumn(
        "month", explode(sequence("month", "until"))
    )
    month_end = last_day(make_date(lit(year), "month", lit(1))).alias("month_end")
    return snapshots.groupBy(month_end, "department", "status").agg(
        count("*").alias("headcount"),
        F.sum("salary").cast(PAYROLL_TYPE).alias("payroll"),
    )
