"""Streaming jobs that maintain alert tables for individual employee updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, struct

from rostersift.functions.text import folded
from rostersift.operators.ordered import max_before, with_running_aggregates
from rostersift.operators.skew import skew_join
from rostersift.plans.changes.history import select_updates_with_id
from rostersift.plans.changes.upsert import UPDATE_ORDER
from rostersift.plans.cleaning.fields import select_cleaned
from rostersift.sources.tables import FolderTable, Warehouse
from rostersift.streaming.runner import StreamJob, for_each_batch, start_job
from rostersift.workspace import materialize, allocate_scratch_folder

SALARY_JUMP_THRESHOLD_PCT = 20

CONFLICT_SCHEMA = "update_id bigint, employee_id bigint, email string, other_holders bigint, first_holder bigint"
JUMP_SCHEMA = (
    "update_id bigint, employee_id bigint, changed_at timestamp_ntz, "
    "previous_salary decimal(10,2), salary decimal(10,2)"
)


def start_email_alerts(
    updates_df: DataFrame,
    employees_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``email_conflicts``, with one alert per update whose email belongs to another existing employee.

    The employee table is aggregated to one row per email once, at startup, so an address shared by
    thousands of employees does not cause join fan-out.
    """
    normalized_email = folded(col("email")).alias("email")
    lookup_warehouse = Warehouse(
        warehouse.spark, allocate_scratch_folder(warehouse.spark, "lookups")
    )
    holdings, holders = (
        lookup_warehouse.table(name, bucket_by=["email"])
        for name in ("holdings", "holders")
    )
    holdings.replace(
        employees_df.select(normalized_email, "employee_id").distinct().dropna()
    )
    holders.replace(_summarize_holders(holdings.read()))
    alerts = warehouse.table("email_conflicts", CONFLICT_SCHEMA)
    process_batch = partial(
        record_conflicts, holdings=holdings, holders=holders, alerts=alerts
    )
    email_updates_df = select_cleaned(
        updates_df, "update_id", "employee_id", normalized_email
    )
    writers = {"email_conflicts": for_each_batch(email_updates_df, process_batch)}
    return start_job(warehouse, writers, alerts.read, trigger_interval)


def _summarize_holders(holdings: DataFrame) -> DataFrame:
    """Return each email's employee count (``holders``) and two smallest employee ids (``lowest``, ``second``)."""
    min_ids_df = holdings.groupBy("email").agg(F.min("employee_id").alias("lowest"))
    non_min_id = nullif(col("employee_id"), col("lowest"))
    by_email = skew_join(holdings, min_ids_df, ["email"]).groupBy("email", "lowest")
    return by_email.agg(count("*").alias("holders"), F.min(non_min_id).alias("second"))


def record_conflicts(
    claims: DataFrame,
    batch_id: int,
    holdings: FolderTable,
    holders: FolderTable,
    alerts: FolderTable,
) -> None:
    """Upsert a micro-batch's email conflicts by update id, so redeliveries and replays create no duplicates."""
    claims = claims.dropna()
    join_keys = ["email", "employee_id"]
    matched_df = skew_join(claims, holders.read_around(claims, ["email"]), ["email"])
    conflicts_df = materialize(
        matched_df.where("holders > 1 OR lowest <> employee_id").distinct()
    )
    ownership_df = holdings.read_around(conflicts_df, join_keys).withColumn(
        "own", lit(1)
    )
    new_alerts_df = skew_join(conflicts_df, ownership_df, join_keys, "left").selectExpr(
        "update_id",
        "employee_id",
        "email",
        "holders - coalesce(own, 0) AS other_holders",
        "IF(lowest = employee_id, second, lowest) AS first_holder",
    )
    alerts.merge(new_alerts_df, ["update_id"], batch_id=batch_id)


def start_salary_alerts(
    updates_df: DataFrame,
    warehouse: Warehouse,
    jump_pct: int = SALARY_JUMP_THRESHOLD_PCT,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``salary_jumps``: updates that change an employee's salary by more than ``jump_pct`` percent."""
    salary_updates_df = select_updates_with_id(updates_df, "salary").where("salary > 0")
    history = warehouse.table(
        "salary_history", salary_updates_df.schema, bucket_by=["employee_id"]
    )
    alerts = warehouse.table("salary_jumps", JUMP_SCHEMA, bucket_by=["update_id"])
    process_batch = partial(
        revise_jumps, history=history, alerts=alerts, jump_pct=jump_pct
    )
    writers = {"salary_jumps": for_each_batch(salary_updates_df, process_batch)}
    return start_job(warehouse, writers, alerts.read, trigger_interval)


def revise_jumps(
    batch: DataFrame,
    batch_id: int,
    history: FolderTable,
    alerts: FolderTable,
    jump_pct: int = SALARY_JUMP_THRESHOLD_PCT,
) -> None:
    """Merge a micro-batch into the salary history and re-evaluate alerts for each update and its successor.

    A late-arriving update can therefore add, change or retract an alert. History is stored in a table rather
    than in per-employee state, so no task has to hold all the updates for a hot key.
    """
    if history.has_batch(batch_id):
        return
    incoming_df = materialize(batch.distinct())
    employee_ids_df = incoming_df.select("employee_id").distinct()
    existing_df = skew_join(
        history.read_around(incoming_df, ["employee_id"]),
        employee_ids_df,
        ["employee_id"],
        "left_semi",
    )
    timeline_df = incoming_df.withColumn("arrived", lit(True)).unionByName(
        existing_df.join(incoming_df, "update_id", "left_anti").withColumn(
            "arrived", lit(False)
        )
    )
    previous_update = max_before(struct(*UPDATE_ORDER, "salary", "arrived"))
    evaluated_df = materialize(
        with_running_aggregates(
            timeline_df, ["employee_id"], UPDATE_ORDER, previous=previous_update
        )
        .withColumn(
            "jumps",
            expr(f"abs(salary - previous.salary) * 100 > previous.salary * {jump_pct}"),
        )
        .where("(arrived AND jumps) OR previous.arrived")
        .selectExpr(
            "update_id",
            "employee_id",
            "changed_at",
            "previous.salary AS previous_salary",
            "salary",
            "jumps",
        )
    )
    within_threshold_df = evaluated_df.where("NOT jumps")
    retracted_df = within_threshold_df.join(
        alerts.read_around(within_threshold_df, ["update_id"]), "update_id", "left_semi"
    )
    alerts.merge(
        evaluated_df.where("jumps").drop("jumps"),
        ["update_id"],
        deleted=retracted_df,
        batch_id=batch_id,
    )
    history.merge(incoming_df, ["employee_id", "update_id"], batch_id=batch_id)
