"""Read and write CSV deliveries in an inbox folder.

A delivery is a single CSV file, or a ``delivery=`` folder in which a large file is split into parts.
Fields are comma-separated, and double quotes inside a quoted field are escaped by doubling. Each record is
one line, so even a single large file is read in parallel, and an unclosed quote cannot affect later lines.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_csv,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rostersift.functions.text import is_blank
from rostersift.operators.skew import skew_join
from rostersift.sources.dataset import BATCH_BYTES
from rostersift.sources.files import resolve_hadoop_path, escape_glob
from rostersift.workspace import materialize, allocate_scratch_folder, temporary_results

PART_BYTES_SETTING = "spark.rostersift.deliveryPartBytes"
DEFAULT_PART_BYTES = 2**30

_CSV_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Matches one field: an optional quoted section, possibly unclosed, followed by anything up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+'
# The CSV parser is limited to 20,480 fields, which a line of this length cannot reach.
_MAX_SAFE_LINE_LENGTH = 20_000
# Matches the folder of a delivery's continuation parts, which have no header.
_CONTINUATION_PATH_PATTERN = r"^delivery=[^/]*/part=more/"


def read_deliveries(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read an inbox, or just the paths in ``only``, using the all-string ``schema`` and adding ``file_name``.

    Empty and space-only lines are skipped, and the first remaining line of each file is dropped as its header.
    Every other line is a record: fields are mapped by position, short rows are padded and long rows truncated.
    """
    paths = [escape_glob(path) for path in ([inbox] if only is None else only)]
    return _parse_records(
        spark.read.option("recursiveFileLookup", "true").text(paths), inbox, schema
    )


def stream_deliveries(
    spark: SparkSession, inbox: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving inbox files, parsing them as in `read_deliveries`."""
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes
    )
    return _parse_records(reader.text(escape_glob(inbox)), inbox, schema)


def list_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the ``file_name`` and file or folder ``path`` of each non-empty delivery, without opening any files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(inbox))
    )
    relative_path = _get_relative_path(spark, inbox)
    folder_path = when(
        relative_path.startswith("delivery="),
        regexp_replace("path", r"/part=[^/]*/[^/]*\z", ""),
    )
    return files_df.select(
        _extract_file_name(relative_path).alias("file_name"),
        coalesce(folder_path, "path").alias("path"),
    ).distinct()


def read_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Read every line of the inbox's files as ``(file_name, line_no, line_text)``.

    Lines are numbered within each file block and then offset, so only the block line counts need an ordered window.
    """
    text_df = spark.read.option("recursiveFileLookup", "true").text(escape_glob(inbox))
    lines_df = materialize(
        text_df.select(
            _decode_path(_get_relative_path(spark, inbox)).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = materialize(
        blocks_df.select(
            "file_name", "block", (last_line_no - col("last")).alias("offset")
        )
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "block"])
    return joined_df.select(
        "file_name", (col("position") + col("offset")).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, r'^"([^"]*+(?:""[^"]*+)*+)"?', "$1")
        value = when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)
        return when(~field.isin("", '"', '""'), value)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})")), unquote
    )


def unpack_deliveries(lines_df: DataFrame, inbox: str | None = None) -> str:
    """Write archived ``(file_name, line_no, line_text)`` rows verbatim as deliveries and return the inbox path.

    The inbox defaults to a new scratch folder, and deliveries it already contains are skipped. Large files
    are split into parts of about `PART_BYTES_SETTING` bytes, so that no single task writes one in full.
    """
    spark = lines_df.sparkSession
    inbox = inbox or allocate_scratch_folder(spark, "inbox")
    fs, inbox_path = resolve_hadoop_path(spark, inbox)
    line = col("line_text")
    line_no = col("line_no")
    part_bytes = int(spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))
    layouts_df = lines_df.groupBy("file_name").agg(
        F.min(when(~is_blank(line), line_no)).alias("header_no"),
        ceil(part_bytes / avg(octet_length(line) + 1)).alias("part_lines"),
    )
    if fs.exists(inbox_path):
        layouts_df = layouts_df.join(
            list_deliveries(spark, inbox), "file_name", "left_anti"
        )
    with temporary_results():
        (
            skew_join(
                lines_df,
                materialize(layouts_df.withColumn("delivery", _encode_folder_name())),
                ["file_name"],
            )
            .withColumn(
                "number", expr("greatest((line_no - header_no) DIV part_lines, 0)")
            )
            .withColumn("part", expr("IF(number = 0, 'first', 'more')"))
            .repartition("delivery", "number")
            .sortWithinPartitions("delivery", "part", "line_no")
            .select("delivery", "part", "line_text")
            .write.mode("append")
            .partitionBy("delivery", "part")
            .text(inbox)
        )
    return inbox


def _parse_records(text_df: DataFrame, inbox: str, schema: StructType) -> DataFrame:
    path = _get_relative_path(text_df.sparkSession, inbox)
    has_header = (col("_metadata.file_block_start") == 0) & ~path.rlike(
        _CONTINUATION_PATH_PATTERN
    )
    lines_df = text_df.where(~is_blank(col("value"))).select(
        "value",
        _extract_file_name(path).alias("file_name"),
        when(has_header, xxhash64(path)).otherwise(0).alias("opening"),
    )
    fields = from_csv(
        _sanitize_line(col("value"), len(schema)), schema.toDDL(), _CSV_DIALECT
    )
    # Use a generator so that each line is parsed once, however many downstream expressions reference its fields.
    return _drop_headers(lines_df).select(inline(array(fields)), "file_name")


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each block whose ``opening``, a hash of its file path, is nonzero.

    Spark's header option would also drop tab-only lines, and no built-in function can access the
    previous row without a shuffle, so this step runs in Python on whole Arrow batches.
    """

    def drop_first_lines(batches):
        previous_hash = 0
        for batch in batches:
            path_hashes = batch["opening"].to_numpy()
            yield batch.drop_columns("opening").filter(
                (path_hashes == 0) | (np.diff(path_hashes, prepend=previous_hash) == 0)
            )
            previous_hash = path_hashes[-1]

    return lines_df.mapInArrow(drop_first_lines, lines_df.drop("opening").schema)


def _sanitize_line(line: Column, num_fields: int) -> Column:
    """Work around CSV parser limits by dropping extra fields from very long lines and closing a trailing open quote."""
    leading_fields = regexp_extract(
        line, rf"^(?:{_FIELD_PATTERN},){{0,{num_fields - 1}}}+{_FIELD_PATTERN}", 0
    )
    truncated_line = when(
        octet_length(line) > _MAX_SAFE_LINE_LENGTH, leading_fields
    ).otherwise(line)
    ends_in_opening_quote = line.endswith('"') & line.rlike(
        rf'^(?:{_FIELD_PATTERN},){{0,{num_fields - 1}}}+"\z'
    )
    return when(ends_in_opening_quote, concat(line, lit('"'))).otherwise(truncated_line)


def _encode_folder_name() -> Column:
    """Percent-encode ``file_name``, with ``~`` for ``%`` so that neither Spark nor the file system escapes it again."""
    encoded = url_encode("file_name")
    for character, escape in (("+", "%20"), ("*", "%2A"), ("%", "~")):
        encoded = replace(encoded, lit(character), lit(escape))
    return concat_ws("", encoded, lit(".d"))


def _extract_file_name(path: Column) -> Column:
    """Extract the delivery name from ``delivery=<name>.d/part=<part>/<file>``, falling back to the file's path."""
    folder = substring_index(substring_index(path, ".d/", 1), "=", -1)
    return _decode_path(
        when(
            path.startswith("delivery="), replace(folder, lit("~"), lit("%"))
        ).otherwise(path)
    )


def _get_relative_path(spark: SparkSession, inbox: str) -> Column:
    """Return a row's percent-encoded file path relative to the inbox, to distinguish same-named files in subfolders."""
    fs, inbox_path = resolve_hadoop_path(spark, inbox)
    root = fs.makeQualified(inbox_path).toUri().getRawPath().rstrip("/") + "/"
    root_position = instr("_metadata.file_path", root)
    relative_path = substr("_metadata.file_path", root_position + len(root))
    return when(root_position > 0, relative_path).otherwise(col("_metadata.file_name"))


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
