"""Rewrite malformed CSV deliveries in the standard layout, so positional parsing does not corrupt their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    explode_outer,
    forall,
    get,
    isnull,
    lit,
    lower,
    min_by,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from rostersift.functions.text import is_blank
from rostersift.operators.compare import fingerprint
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.jobs import LoadMismatchError
from rostersift.plans.schema import RAW_FIELDS, RAW_SCHEMA
from rostersift.sources.deliveries import read_deliveries, split_fields
from rostersift.sources.exports import CsvExport
from rostersift.sources.tables import Table
from rostersift.workspace import frees_steps, materialize

DAMAGED = "damaged"

# Matches an amount that was split into two fields by an unquoted thousands separator.
_SPLIT_AMOUNT_PATTERN = r"^[$][0-9]{1,3},[0-9]{3}([.][0-9]+)?\z"


@frees_steps
def repair_deliveries(
    lines: DataFrame, export: CsvExport, quarantine: Table
) -> DataFrame:
    """Overwrite the export with the recoverable records, and the quarantine with the original damaged lines.

    The staged files are published only if the standard reader reads back exactly those records;
    otherwise `LoadMismatchError` is raised. Returns the result of `parse_by_header` without ``line_text``.
    """
    parsed = materialize(parse_by_header(lines))
    recovered = parsed.where(col("outcome") != DAMAGED).select(*RAW_FIELDS)
    staging_path = export.stage(recovered)
    if fingerprint(
        read_deliveries(lines.sparkSession, staging_path, RAW_SCHEMA).select(
            *RAW_FIELDS
        )
    ) != fingerprint(recovered):
        raise LoadMismatchError(
            f"The files in {staging_path} do not read back as the records that were written."
        )
    quarantine.replace(
        parsed.where(col("outcome") == DAMAGED).select(
            "file_name", "line_no", "line_text"
        )
    )
    export.publish(staging_path)
    return parsed.drop("line_text")


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each record of a line archive using its file's column names, and add the parse ``outcome``.

    A header is a line containing all raw field names. If a file starts with one, it defines the columns;
    otherwise the standard layout is assumed. The outcome is ``complete``, ``rejoined`` (a salary split at
    its comma was merged) or ``trimmed`` (empty extra fields were dropped). Any other record is
    ``damaged``: its fields are null and its ``line_text`` is preserved.
    """
    line = regexp_replace("line_text", r"^\uFEFF", "")
    non_blank_lines = lines.withColumn("line", line).where(~is_blank(col("line")))
    with_layout = skew_join(
        non_blank_lines, _infer_file_layouts(non_blank_lines), ["file_name"]
    )
    # Wrap the split in a generator so it is evaluated once per line, however many expressions use the fields.
    tokenized = with_layout.withColumn(
        "fields", explode_outer(array(split_fields(col("line"))))
    )
    classified = tokenized.where(~_is_header(col("line"), col("fields"))).withColumn(
        "outcome", _classify_parse_outcome()
    )

    salary_index = col("places.salary")
    is_rejoined = col("outcome") == "rejoined"

    def extract_field(name: str) -> Column:
        index = col("places")[name]
        raw_value = get(
            "fields", index + (is_rejoined & (index > salary_index)).cast("int")
        )
        value = (
            when(is_rejoined, _rejoin_split_salary()).otherwise(raw_value)
            if name == "salary"
            else raw_value
        )
        return when(col("outcome") != DAMAGED, value).alias(name)

    original_line = when(col("outcome") == DAMAGED, col("line_text")).alias("line_text")
    return classified.select(
        "file_name",
        "line_no",
        "outcome",
        *map(extract_field, RAW_FIELDS),
        original_line,
    )


def _infer_file_layouts(non_blank_lines: DataFrame) -> DataFrame:
    """Return each file's column count (``width``) and the zero-based indices of the raw fields (``places``)."""
    first_lines = non_blank_lines.groupBy("file_name").agg(
        min_by("line", "line_no").alias("line")
    )
    tokenized = first_lines.withColumn(
        "names", _lowercase_fields(split_fields(col("line")))
    )
    column_names = when(_is_header(col("line"), col("names")), col("names")).otherwise(
        lit(list(RAW_FIELDS))
    )
    field_indices = struct(
        *(
            (array_position("names", name) - 1).cast("int").alias(name)
            for name in RAW_FIELDS
        )
    )
    headers = tokenized.withColumn("names", column_names)
    return materialize(
        headers.select(
            "file_name", size("names").alias("width"), field_indices.alias("places")
        )
    )


def _lowercase_fields(fields: Column) -> Column:
    return transform(fields, lambda field: lower(field))


def _is_header(line: Column, fields: Column) -> Column:
    """Return whether a line contains all raw field names.

    A substring check for one name short-circuits the full comparison for nearly all records.
    """
    has_all_names = (
        size(array_except(lit(list(RAW_FIELDS)), _lowercase_fields(fields))) == 0
    )
    return lower(line).contains(RAW_FIELDS[0]) & has_all_names


def _rejoin_split_salary() -> Column:
    return concat(
        get("fields", col("places.salary")),
        lit(","),
        get("fields", col("places.salary") + 1),
    )


def _classify_parse_outcome() -> Column:
    extra_field_count = size("fields") - col("width")
    return (
        when(
            (regexp_count("line", lit('"')) % 2 == 1) | (extra_field_count < 0), DAMAGED
        )
        .when(extra_field_count == 0, "complete")
        .when(
            (extra_field_count == 1)
            & _rejoin_split_salary().rlike(_SPLIT_AMOUNT_PATTERN),
            "rejoined",
        )
        .when(
            forall(F.slice("fields", col("width") + 1, extra_field_count), isnull),
            "trimmed",
        )
        .otherwise(DAMAGED)
    )
