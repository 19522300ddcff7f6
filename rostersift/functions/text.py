"""Column expressions for normalizing and validating names, labels, categories and email addresses.

Trimming removes spaces only; tabs and non-breaking spaces are preserved.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    split,
    translate,
    try_element_at,
    upper,
    when,
)

# A well-formed email address: ASCII local part, host, and a top-level domain of at least two letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}\z"


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def folded(text: Column) -> Column:
    """Normalize text for matching by trimming and lowercasing it. Blank values become null."""
    trimmed = F.trim(text)
    return when(trimmed != "", lower(trimmed))


def proper_case(text: Column) -> Column:
    """Trim the text and title-case each space-separated word: ``o'NEIL`` becomes ``O'neil``."""
    return initcap(F.trim(text))


def proper_label(text: Column, acronyms: Sequence[str]) -> Column:
    """Like `proper_case`, but uppercase the value if the entire string matches one of ``acronyms``."""
    uppercased = upper(F.trim(text))
    return when(uppercased.isin(*acronyms), uppercased).otherwise(proper_case(text))


def category(
    text: Column, allowed: Sequence[str], default: str | None = None, trim: bool = False
) -> Column:
    """Return the entry in ``allowed`` that matches the text case-insensitively, or ``default`` if none does."""
    category_map = create_map(
        *(lit(part) for name in allowed for part in (name.upper(), name))
    )
    matched_category = try_element_at(
        category_map, upper(F.trim(text) if trim else text)
    )
    return coalesce(matched_category, lit(default))


def concat_names(*names: Column) -> Column:
    """Join the non-null names with a single space."""
    return concat_ws(" ", *names)


def is_email(text: Column) -> Column:
    """Return true if the text is a well-formed email address without any normalization; false for null."""
    return text.isNotNull() & text.rlike(EMAIL_PATTERN)


def to_email(text: Column) -> Column:
    """Return the trimmed, lowercased email address, or null if it is malformed."""
    address = lower(F.trim(text))
    return when(address.rlike(EMAIL_PATTERN), address)


def email_domain(email: Column) -> Column:
    """Extract the text after the first ``@``, up to the second if present; null if there is no ``@``."""
    return get(split(email, "@"), 1)


def text_pattern(text: Column) -> Column:
    """Return a format mask that replaces ASCII digits and letters with 9, A and a: ``E-17`` becomes ``A-99``."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two strings' character bigram sets, from 0 to 1; null if either is null.

    Each string is padded with a space on both sides. This runs in linear time, so long strings need no truncation.
    """
    left_bigrams, right_bigrams = (
        array_distinct(
            regexp_extract_all(concat(lit(" "), text, lit(" ")), lit("(?s)(?=(..))."))
        )
        for text in (left, right)
    )
    return (
        2
        * array_size(array_intersect(left_bigrams, right_bigrams))
        / (array_size(left_bigrams) + array_size(right_bigrams))
    )
