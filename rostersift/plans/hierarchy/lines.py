"""Traverse and validate reporting chains of arbitrary depth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
)

from rostersift.functions.conditions import first_matching_label
from rostersift.functions.numbers import PAYROLL_TYPE
from rostersift.operators.forest import descendant_totals, line_ends, loop_members
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.extract import deduplicate_and_validate
from rostersift.plans.cleaning.fields import ACTIVE, TERMINATED
from rostersift.workspace import materialize


def build_manager_edges(employees: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one ``node`` per non-null employee id, with its minimum manager id as ``parent`` and any aggregates."""
    grouped = employees.where("employee_id IS NOT NULL").groupBy(
        col("employee_id").alias("node")
    )
    return materialize(grouped.agg(F.min("manager_id").alias("parent"), *agg_exprs))


def trace_reporting_chains(employees: DataFrame) -> DataFrame:
    """Classify each employee's chain as ``top`` (reaches a root), ``broken`` (unknown manager) or ``loop`` (cycle)."""
    outcome = first_matching_label(
        {"loop": isnull("last"), "top": isnull("last_parent"), "broken": lit(True)}
    )
    return line_ends(build_manager_edges(employees)).select(
        col("node").alias("employee_id"),
        outcome.alias("outcome"),
        col("last").alias("top_id"),
        col("depth").cast("int"),
    )


def find_cycles(employees: DataFrame) -> DataFrame:
    """Return employees who directly or indirectly manage themselves, with their cycle's minimum id and length."""
    edges = build_manager_edges(employees)
    members = loop_members(edges)
    members_with_length = skew_join(members, members.groupBy("loop").count(), ["loop"])
    return members_with_length.join(edges, "node").selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "loop AS cycle_id",
        "count AS cycle_length",
    )


def aggregate_subordinates(employees: DataFrame) -> DataFrame:
    """Return the headcount, payroll and number of levels of each manager's direct and indirect reports."""
    salary = F.max("salary")
    agg_exprs = {
        "pay": coalesce(salary, lit(0)).cast("decimal(38,2)"),
        "paid_people": salary.isNotNull().cast("bigint"),
    }
    edges = build_manager_edges(
        employees, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return descendant_totals(edges, list(agg_exprs)).selectExpr(
        "node AS manager_id",
        "children AS direct_reports",
        "descendants AS total_reports",
        f"CAST(IF(paid_people > 0, pay, NULL) AS {PAYROLL_TYPE}) AS payroll",
        "CAST(levels AS int) AS levels_below",
    )


def propose_managers(employees: DataFrame) -> DataFrame:
    """Propose the nearest active ancestor, if any, for each active employee whose manager is not active.

    Employees are never proposed as their own manager. Only the subgraph of non-active employees is
    traversed, since a chain that exits it reaches either an active employee or a missing manager.
    """
    edges = build_manager_edges(
        employees, bool_or(col("status").eqNullSafe(ACTIVE)).alias("active")
    )
    active = edges.where("active")
    ancestors = materialize(line_ends(edges.where("NOT active"))).selectExpr(
        "node AS manager_id", "last_parent AS reached", "CAST(depth + 2 AS int) AS hops"
    )
    ancestors = skew_join(
        ancestors, active.selectExpr("node AS reached"), ["reached"], "left_semi"
    )

    subordinates = active.where("parent IS NOT NULL").selectExpr(
        "node AS employee_id", "parent AS manager_id"
    )
    orphaned = skew_join(
        subordinates,
        active.selectExpr("node AS manager_id"),
        ["manager_id"],
        "left_anti",
    )
    return skew_join(orphaned, ancestors, ["manager_id"], "left").selectExpr(
        "employee_id",
        "manager_id",
        "IF(reached <> employee_id, reached, NULL) AS new_manager_id",
        "IF(reached <> employee_id, hops, NULL) AS hops",
    )


def find_invalid_managers(raw: DataFrame, as_of: date) -> DataFrame:
    """Return an extract's clean employees whose manager is themselves, terminated, rejected by cleaning or unknown."""
    employees = materialize(
        deduplicate_and_validate(raw, as_of).select(
            "employee_id", "manager_id", "status", isnull("reason").alias("is_clean")
        )
    )
    # Null when an id appears in the extract but has no clean row.
    is_terminated = bool_and(when(col("is_clean"), col("status") == TERMINATED))
    managers = employees.groupBy(col("employee_id").alias("manager_id")).agg(
        struct(is_terminated.alias("terminated")).alias("manager")
    )
    problem = first_matching_label(
        {
            "self": col("manager_id") == col("employee_id"),
            "terminated": col("manager.terminated"),
            "unknown": isnull("manager"),
            "rejected": isnull("manager.terminated"),
        }
    )
    subordinates = employees.where("is_clean AND manager_id IS NOT NULL").select(
        "employee_id", "manager_id"
    )
    joined = skew_join(subordinates, managers, ["manager_id"], "left")
    return joined.select("employee_id", "manager_id", problem.alias("problem")).where(
        "problem IS NOT NULL"
    )
