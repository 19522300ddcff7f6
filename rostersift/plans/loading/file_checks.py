"""Line-level validation of delivered CSV files, to catch malformed lines that positional parsing would hide."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from rostersift.functions.conditions import first_matching_label
from rostersift.functions.numbers import percentage
from rostersift.functions.text import is_blank
from rostersift.operators.skew import skew_join
from rostersift.plans.schema import RAW_FIELDS
from rostersift.sources.tables import Table
from rostersift.workspace import materialize

FAULTS = ("unclosed_quote", "repeated_header", "short_line", "long_line")

# Matches one CSV field: everything up to the next comma outside double quotes.
_FIELD_PATTERN = r'[^",]*+(?:"[^"]*+"[^",]*+)*+'


def is_header(line: Column, fields: Sequence[str]) -> Column:
    """Return whether a line lists the field names in order, ignoring case, quoting and a leading byte-order mark."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, fields))
    return line.rlike(rf"(?i)^\uFEFF?{header_pattern}\z")


def detect_line_fault(line: Column, fields: Sequence[str]) -> Column:
    """Return the first of `FAULTS` that applies to a line read as a record, or null if it is well-formed or blank."""
    has_all_fields = line.rlike(
        rf"^(?:{_FIELD_PATTERN},){{{len(fields) - 1}}}{_FIELD_PATTERN}\z"
    )
    unquoted = regexp_replace(line, '"[^"]*"', "")
    is_short = regexp_count(unquoted, lit(",")) + 1 < len(fields)
    fault = first_matching_label(
        {
            "unclosed_quote": unquoted.contains('"'),
            "short_line": is_short,
            "long_line": lit(True),
        }
    )
    return when(is_header(line, fields), "repeated_header").when(
        ~has_all_fields & ~is_blank(line), fault
    )


def check_files(
    lines: DataFrame, quarantine: Table, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Return a per-file validation report for a line archive, and overwrite the quarantine with the malformed lines.

    A file's header is its first non-blank line. Every line is first counted as a record and the header
    is subtracted afterwards, which avoids shuffling all of a file's lines to one task.
    """
    classified = lines.withColumn("fault", detect_line_fault(col("line_text"), fields))
    is_blank_line = is_blank(col("line_text"))
    file_stats = materialize(
        classified.groupBy("file_name").agg(
            F.min(when(~is_blank_line, col("line_no"))).alias("header_line"),
            greatest(count_if(~is_blank_line) - 1, lit(0)).alias("records"),
            count_if(is_blank_line).alias("blank_lines"),
            *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
            *(
                F.min(when(col("fault") == fault, col("line_no"))).alias(
                    f"first_{fault}"
                )
                for fault in FAULTS
            ),
        )
    )

    headers = file_stats.select("file_name", col("header_line").alias("line_no"))
    quarantine.replace(
        classified.where("fault IS NOT NULL").join(
            headers, ["file_name", "line_no"], "left_anti"
        )
    )

    def header_has_fault(fault: str) -> Column:
        return coalesce(col(f"first_{fault}") == col("header_line"), lit(False))

    return file_stats.select(
        "file_name",
        header_has_fault("repeated_header").alias("header_ok"),
        "records",
        "blank_lines",
        *(
            (col(fault) - header_has_fault(fault).cast("int")).alias(f"{fault}s")
            for fault in FAULTS
        ),
    )


def find_overlaps(lines: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """For each file with records, count those that also appear in a file whose name sorts earlier.

    ``mainly_from`` is the source of the most duplicates. Each non-blank, non-header line is attributed to the
    first file that contains it, so files are never compared pairwise and only line hashes are shuffled.
    """
    line = col("line_text")
    records = lines.where(~is_blank(line) & ~is_header(line, fields))
    hash_counts = materialize(
        records.groupBy("file_name", unhex(sha2(line, 256)).alias("digest")).count()
    )
    origins = hash_counts.groupBy("digest").agg(F.min("file_name").alias("origin"))
    counts_by_origin = (
        skew_join(hash_counts, origins, ["digest"])
        .groupBy("file_name", "origin")
        .agg(F.sum("count").alias("lines"))
    )

    is_duplicate = col("origin") != col("file_name")
    duplicate_count = F.sum(when(is_duplicate, col("lines")).otherwise(0))
    return counts_by_origin.groupBy("file_name").agg(
        F.sum("lines").alias("records"),
        duplicate_count.alias("repeated_records"),
        percentage(duplicate_count, F.sum("lines")).alias("repeated_pct"),
        min_by("origin", when(is_duplicate, struct(-col("lines"), "origin"))).alias(
            "mainly_from"
        ),
    )
