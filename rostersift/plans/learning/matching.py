"""Supervised record linkage: learn from clerical review labels whether two raw records are the same person."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    isnull,
    levenshtein,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from rostersift.functions.dates import day_readings
from rostersift.functions.numbers import to_integer
from rostersift.functions.text import folded, dice_similarity
from rostersift.operators.rows import dedupe_by_key
from rostersift.operators.skew import find_hot_keys, fits_broadcast, skew_join
from rostersift.plans.cleaning.fields import cleaned
from rostersift.plans.identity.duplicates import pair_similar_names
from rostersift.plans.learning.features import is_held_out
from rostersift.workspace import materialize, materialize_with_metrics

FUZZY_MATCH_FIELDS = ("first_name", "last_name", "email")
EXACT_MATCH_FIELDS = ("address", "city", "zip_code", "job_title", "department")
DATE_FIELDS = ("birth_date", "hire_date")

_FIELDS = (*FUZZY_MATCH_FIELDS, *EXACT_MATCH_FIELDS, *DATE_FIELDS)
_PAIR_ID_COLUMNS = ["left_id", "right_id"]


def score_pairs(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """Add a ``match_probability`` to every review whose two records are ``found``.

    A logistic regression on similarity features is trained on the labelled pairs that are not
    ``held_out``. The probability is null unless the training set contains both classes.
    """
    review_pairs = _normalize_review_pairs(reviews)
    employee_ids = review_pairs.select(
        explode(array(*_PAIR_ID_COLUMNS)).alias("id")
    ).distinct()
    return _add_match_scores(
        review_pairs,
        _select_most_complete_records(
            skew_join(_select_candidate_records(raw), employee_ids, ["id"], "left_semi")
        ),
    ).drop(*_PAIR_ID_COLUMNS)


def propose_pairs(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """Score candidate pairs not queued for review, as in `score_pairs`, and return the top pair for each id.

    Ids below 1 are placeholders shared by many people, and are never proposed.
    """
    review_pairs = _normalize_review_pairs(reviews)
    candidates = _select_candidate_records(raw)
    records = _select_most_complete_records(candidates)
    candidate_pairs = _find_candidate_pairs(
        candidates.where("id > 0"), records.where("id > 0")
    )
    new_pairs = materialize(
        candidate_pairs.subtract(review_pairs.select(*_PAIR_ID_COLUMNS).distinct())
    )
    scored = _add_match_scores(
        review_pairs.unionByName(new_pairs, allowMissingColumns=True), records
    ).where("review_id IS NULL")

    pair = struct(
        (-col("match_probability")).alias("doubt"),
        *_PAIR_ID_COLUMNS,
        "match_probability",
    )
    pairs_by_id = scored.select(
        explode(array(*_PAIR_ID_COLUMNS)).alias("id"), pair.alias("pair")
    )
    return (
        pairs_by_id.groupBy("id")
        .agg(F.min("pair").alias("pair"))
        .select("pair.*")
        .drop("doubt")
        .distinct()
    )


def _find_candidate_pairs(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Return the id pairs with the same birth date and a similar name.

    Ids that are identical on all compared fields would get the same score against any other record.
    Each is therefore paired only with the smallest id in its group, which represents the group in
    comparisons with other candidates.
    """
    record_hashes = records.select(
        "id", unhex(sha2(to_json("record"), 256)).alias("digest")
    )
    hash_groups = record_hashes.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("ids")
    )
    duplicate_groups = materialize(hash_groups.where("ids > 1"))
    duplicate_pairs = materialize(
        skew_join(record_hashes, duplicate_groups, ["digest"])
        .where("id > first")
        .select("first", "id")
    )
    canonicalized = skew_join(candidates, duplicate_pairs, ["id"], "left").withColumns(
        {"employee_id": coalesce("first", "id"), "birth_date": cleaned("birth_date")}
    )
    return (
        pair_similar_names(canonicalized)
        .select(*_PAIR_ID_COLUMNS)
        .union(duplicate_pairs)
    )


def evaluate_matches(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row with precision, recall and F1 on the held-out pairs."""
    predicted = col("match_probability") >= threshold
    actual = col("same_person")
    true_positives = count_if(predicted & actual)
    predicted_positives = count_if(predicted)
    actual_positives = count_if(actual)
    return scores.where("held_out").agg(
        count("*").alias("held_out_pairs"),
        try_divide(true_positives, predicted_positives).alias("precision"),
        try_divide(true_positives, actual_positives).alias("recall"),
        try_divide(true_positives * 2, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )


def _normalize_review_pairs(reviews: DataFrame) -> DataFrame:
    """Parse each review's ids as integers and put the smaller on the left, so pairs are order-independent."""
    ids = sort_array(
        array(
            *(
                to_integer(col(name))
                for name in ("left_employee_id", "right_employee_id")
            )
        )
    )
    return reviews.select(
        "review_id", "same_person", ids[0].alias("left_id"), ids[1].alias("right_id")
    )


def _add_match_scores(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``found``, ``held_out`` and ``match_probability`` to id pairs, some of which are labelled."""
    label = col("same_person")
    is_labelled = col("found") & label.isNotNull()
    is_training = is_labelled & ~col("held_out")
    featurized, class_counts = materialize_with_metrics(
        _add_similarity_features(pairs, records).withColumn(
            "held_out", is_labelled & is_held_out(*map(col, _PAIR_ID_COLUMNS))
        ),
        matches=count_if(is_training & label),
        others=count_if(is_training & ~label),
    )
    probability = (
        _fit_match_model(featurized.where(is_training))
        if all(class_counts.values())
        else lit(None).cast("double")
    )
    return featurized.withColumn(
        "match_probability", when(col("found"), probability)
    ).drop("likeness")


def _fit_match_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return an expression that maps the ``likeness`` features to a probability."""
    examples = training.select(
        array_to_vector("likeness"), col("same_person").cast("double")
    )
    model = LogisticRegression(regParam=0.005, maxIter=20).fit(
        examples.toDF("features", "label")
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        col("likeness")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def _add_similarity_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``found`` (whether both records exist) and ``likeness`` (their similarity features) to each pair."""
    hot_keys = (
        None
        if fits_broadcast(records)
        else find_hot_keys(pairs.select(explode(array(*_PAIR_ID_COLUMNS))), ["col"])
    )
    joined = pairs
    for side in ("left", "right"):
        joined = skew_join(
            joined, records.toDF(f"{side}_id", side), [f"{side}_id"], "left", hot_keys
        )
    left, right = col("left"), col("right")
    return joined.select(
        *pairs.columns,
        (left.isNotNull() & right.isNotNull()).alias("found"),
        _compute_similarity(left, right),
    )


def _select_candidate_records(raw: DataFrame) -> DataFrame:
    """Select the compared fields of raw rows that have an ``id``, with their null count as ``gaps``."""
    null_count = sum(isnull(name).cast("int") for name in _FIELDS)
    return raw.select(
        cleaned("employee_id").alias("id"), null_count.alias("gaps"), *_FIELDS
    ).where("id IS NOT NULL")


def _select_most_complete_records(candidates: DataFrame) -> DataFrame:
    """Return the most complete ``record`` per ``id``, with normalized text and every possible parse of its dates."""
    record = struct(
        *(
            (day_readings if name in DATE_FIELDS else folded)(col(name)).alias(name)
            for name in _FIELDS
        )
    )
    return materialize(
        dedupe_by_key(candidates, ["id"]).select("id", record.alias("record"))
    )


def _compute_similarity(left: Column, right: Column) -> Column:
    """Return an array of symmetric similarity features, each between 0 and 1."""
    features = []
    for name in FUZZY_MATCH_FIELDS:
        features += [
            dice_similarity(left[name], right[name]),
            levenshtein(left[name], right[name], 2) >= 0,
        ]
    for name in (*FUZZY_MATCH_FIELDS, *EXACT_MATCH_FIELDS):
        # Both features become 0 if either value is null, so a missing value is neither a match nor a mismatch.
        features += [left[name] == right[name], left[name] != right[name]]
    for name in DATE_FIELDS:
        dates_match = arrays_overlap(left[name], right[name])
        features += [
            dates_match,
            ~dates_match & (size(left[name]) > 0) & (size(right[name]) > 0),
        ]
    features.append(
        (left["first_name"] == right["last_name"])
        & (left["last_name"] == right["first_name"])
    )
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("likeness")
