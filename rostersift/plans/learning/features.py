"""Shared model utilities: a deterministic holdout split and feature extraction.

Records with identical feature values are grouped into one ``case``. Models train on weighted cases
and predict once per case, so their cost scales with feature cardinality rather than row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from rostersift.functions.text import folded

NUM_FOLDS = 5


def is_held_out(*key_columns: Column) -> Column:
    """Assign about 20% of keys to the holdout set by hash, so rows with the same key are always in the same split."""
    return pmod(xxhash64(*key_columns), lit(NUM_FOLDS)) == 0


def build_feature_terms(categorical_fields: Sequence[str]) -> Column:
    """Build an array of terms from the ``case`` struct: ``name=value`` per categorical field, plus job title tokens."""
    features = col("case")
    category_terms = array(
        *(
            concat_ws("=", lit(name), folded(features[name]))
            for name in categorical_fields
        )
    )
    title_tokens = regexp_extract_all(
        coalesce(lower(features["job_title"]), lit("")), lit(r"[\p{L}\p{N}]+"), 0
    )
    return array_union(category_terms, title_tokens)
