"""Repairs for malformed email addresses, the most common cause of rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    split,
    struct,
    substring_index,
    when,
)

from rostersift.functions.text import email_domain, is_blank, is_email
from rostersift.operators.skew import skew_join
from rostersift.plans.cleaning.fields import cleaned
from rostersift.workspace import materialize


def suggest_emails(
    raw_df: DataFrame, min_domain_rows: int = 20, min_pct: int = 90
) -> DataFrame:
    """Return each distinct repairable ``raw_email`` with its ``repaired_email`` and ``repair`` type.

    ``stray_characters`` are removed. For ``missing_at`` and ``missing_ending``, the address is completed
    with a domain used by at least ``min_domain_rows`` valid addresses, and only if that domain
    accounts for at least ``min_pct`` percent of the rows across all candidate domains.
    """
    valid_email = cleaned("email")
    counts_df = materialize(
        raw_df.where(~is_blank(col("email")))
        .groupBy(
            email_domain(valid_email).alias("domain"),
            when(valid_email.isNull(), col("email")).alias("raw_email"),
        )
        .agg(count("*").alias("row_count"))
    )
    domains_df = counts_df.where(
        col("domain").isNotNull() & (col("row_count") >= min_domain_rows)
    )
    malformed_df = counts_df.where("raw_email IS NOT NULL").select(
        "raw_email",
        "row_count",
        _strip_stray_characters(col("raw_email")).alias("repaired_email"),
    )

    is_repaired = is_email(col("repaired_email"))
    stripped_df = malformed_df.where(is_repaired).withColumn(
        "repair", lit("stray_characters")
    )
    return stripped_df.unionByName(
        _complete_emails(
            malformed_df.where(~is_repaired),
            _build_partial_domains(domains_df),
            min_pct,
        )
    )


def _strip_stray_characters(email: Column) -> Column:
    """Lowercase, trim whitespace and dots, collapse repeated ``@`` and deduplicate semicolon-separated addresses."""
    address = regexp_replace(
        btrim(lower(email), lit(" \t\N{NO-BREAK SPACE}.")), "@+", "@"
    )
    return array_join(array_distinct(split(address, ";")), ";")


def _build_partial_domains(domains_df: DataFrame) -> DataFrame:
    """What a damaged address keeps of ``@example.com``, that is ``example.com`` or ``@example``, with its domains."""
    partial_domain = explode(
        array("domain", concat(lit("@"), substring_index("domain", ".", 1)))
    )
    return materialize(
        domains_df.withColumn("remnant", partial_domain)
        .groupBy("remnant")
        .agg(
            F.max(struct("row_count", "domain")).alias("commonest"),
            F.sum("row_count").alias("fitting_rows"),
        )
    )


def _complete_emails(
    malformed_df: DataFrame, partial_domains_df: DataFrame, min_pct: int
) -> DataFrame:
    """Complete addresses by joining their suffixes to the partial domains, which avoids a cross join.

    Only suffixes with the length of a partial domain are tried. There are few distinct lengths, even with many domains.
    """
    address = col("repaired_email")
    suffix_length = col("size")
    suffix_lengths = lit(
        partial_domains_df.agg(collect_set(length("remnant"))).first()[0]
    ).cast("array<int>")
    exploded_df = malformed_df.withColumn("size", explode(suffix_lengths)).where(
        suffix_length <= length(address)
    )
    suffixes_df = exploded_df.withColumn("remnant", right(address, suffix_length))

    local_part = left(address, length(address) - suffix_length)
    completed_email = concat(local_part, lit("@"), "commonest.domain")
    repair_type = when(col("remnant").startswith("@"), "missing_ending").otherwise(
        "missing_at"
    )
    candidate = struct(
        "commonest.row_count",
        completed_email.alias("repaired_email"),
        repair_type.alias("repair"),
    )
    return (
        skew_join(suffixes_df, partial_domains_df, ["remnant"])
        .where(is_email(completed_email) & ~local_part.endswith("."))
        .groupBy("raw_email", "row_count")
        .agg(
            F.max(candidate).alias("best"), F.sum("fitting_rows").alias("fitting_rows")
        )
        .where(col("best.row_count") * 100 >= col("fitting_rows") * min_pct)
        .select("raw_email", "row_count", "best.repaired_email", "best.repair")
    )
