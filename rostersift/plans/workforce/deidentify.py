"""A de-identified copy of the employee table for analysts, k-anonymous on department, age and location."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    floor,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.jobs import LoadMismatchError
from rostersift.sources.constants import constant_rows
from rostersift.sources.exports import Export
from rostersift.sources.tables import Table
from rostersift.workspace import frees_steps, materialize, temporary_results

MIN_GROUP_SIZE = 5
# Each level suppresses one more quasi-identifier, starting from the last.
QUASI_IDENTIFIERS = ("department", "age_group", "state", "zip_area")
SUPPRESSION_LEVELS = range(len(QUASI_IDENTIFIERS) + 1)
RELEASE_REPORT_SCHEMA = "outcome string, level int, row_count bigint"


def publish_deidentified(
    employees: DataFrame,
    export: Export,
    report: Table,
    secret: str,
    min_group: int = MIN_GROUP_SIZE,
) -> None:
    """Overwrite the export with `deidentify`'s output, and the report with released (per level) and withheld counts.

    The staged files are validated first. If any group is too small, `LoadMismatchError` is raised
    and the previous export is left in place.
    """
    with temporary_results():
        staged_export = export.stage(deidentify(employees, secret, min_group))
    groups = export.read(staged_export).groupBy("level", *QUASI_IDENTIFIERS)
    group_sizes_df = groups.agg(
        count("*").alias("rows"), count_distinct("person_key").alias("people")
    )
    level_stats = (
        group_sizes_df.groupBy("level")
        .agg(F.sum("rows").alias("rows"), F.min("people").alias("people"))
        .collect()
    )
    if any(stats.people < min_group for stats in level_stats):
        raise LoadMismatchError(
            f"{staged_export} has a group of fewer than {min_group} employees and was not published."
        )
    export.publish(staged_export)

    released_counts = dict.fromkeys(SUPPRESSION_LEVELS, 0) | {
        stats.level: stats.rows for stats in level_stats
    }
    withheld_row = ("withheld", None, employees.count() - sum(released_counts.values()))
    report_rows = [
        *(
            ("released", level, row_count)
            for level, row_count in released_counts.items()
        ),
        withheld_row,
    ]
    report.replace(
        constant_rows(employees.sparkSession, report_rows, RELEASE_REPORT_SCHEMA)
    )


@frees_steps
def deidentify(
    employees: DataFrame, secret: str, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Release each row at the lowest suppression ``level`` where its group has at least ``min_group`` distinct IDs.

    Groups exclude rows released at a lower level, and null counts as a regular quasi-identifier value.
    Rows whose group is still too small with all quasi-identifiers suppressed are withheld.
    """
    quasi_identifiers = struct(
        "department",
        (floor(col("age") / 10) * 10).alias("age_group"),
        "state",
        substring("zip_code", 1, 3).alias("zip_area"),
    )
    generalized_df = employees.select(
        "employee_id", quasi_identifiers.alias("traits"), "salary_band", "status"
    )
    released_df = skew_join(
        generalized_df,
        _compute_suppression_levels(generalized_df, min_group),
        ["traits"],
    )
    masked_columns = (
        when(col("level") < len(QUASI_IDENTIFIERS) - index, col("traits")[name]).alias(
            name
        )
        for index, name in enumerate(QUASI_IDENTIFIERS)
    )
    person_key = pseudonymize(col("employee_id"), secret).alias("person_key")
    return released_df.select(
        person_key, "level", *masked_columns, "salary_band", "status"
    )


def pseudonymize(value: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA256 of the value cast to a string, or null for null input.

    The key is embedded in the query plan, so restrict access to Spark's logs.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    key = secret.encode()
    block_size = hashlib.sha256().block_size
    padded_key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    # XOR the key with the ipad and opad constants from RFC 2104.
    inner_key, outer_key = (
        lit(bytes(byte ^ padding for byte in padded_key)) for padding in (0x36, 0x5C)
    )
    return sha2(
        concat(
            outer_key,
            unhex(sha2(concat(inner_key, value.cast("string").cast("binary")), 256)),
        ),
        256,
    )


def _compute_suppression_levels(df: DataFrame, min_group: int) -> DataFrame:
    """Return the suppression ``level`` for each releasable combination of quasi-identifiers in ``traits``.

    The first ``min_group`` IDs of each combination are enough to tell whether a merged group meets
    the threshold, so the table is scanned once and every level is computed from that subset.
    """
    row_number = F.row_number().over(
        Window.partitionBy("traits").orderBy(asc_nulls_last("employee_id"))
    )
    distinct_df = df.select("traits", "employee_id").distinct()
    pending_df = materialize(
        distinct_df.withColumn("place", row_number)
        .where(col("place") <= min_group)
        .drop("place")
    )
    released_dfs = []
    for level in SUPPRESSION_LEVELS:
        retained_columns = (
            col("traits")[name]
            for name in QUASI_IDENTIFIERS[: len(QUASI_IDENTIFIERS) - level]
        )
        keyed_df = pending_df.withColumn("group", struct(lit(level), *retained_columns))
        group_sizes_df = keyed_df.groupBy("group").agg(
            count_distinct("employee_id").alias("people")
        )
        eligible_groups_df = materialize(
            group_sizes_df.where(col("people") >= min_group).select(
                "group", lit(level).alias("level")
            )
        )
        joined_df = materialize(
            skew_join(keyed_df, eligible_groups_df, ["group"], "left").drop("group")
        )
        released_dfs.append(
            joined_df.where("level IS NOT NULL").select("traits", "level")
        )
        pending_df = joined_df.where("level IS NULL").drop("level")
    return materialize(reduce(DataFrame.union, released_dfs).distinct())
