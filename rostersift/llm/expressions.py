"""Column expressions shared across operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text")
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, replacing columns with the same names."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    row = col("row")
    for field_name in nested.schema["added"].dataType.names:
        row = row.withField(field_name, col("added")[field_name])
    return nested.select(row.alias("row")).select("row.*")
