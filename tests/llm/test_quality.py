"""Tests for ordinal model parameter recovery and grading of held-out documents. Small texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from rostersift.llm.ordinal import SparseRows, fit_cumulative_link
from rostersift.llm.quality import fit_quality_model
from rostersift.llm.recipe import CLEAN, JUNK, TOXIC, labels_to_ratings
from rostersift.llm.tables import read_table
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import to_multiset, make_df

RATING_SCHEMA = "doc_id long, grade int"
WORD_BY_GRADE = {1: "awful", 2: "poor", 4: "fair", 5: "superb"}


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -1, 0]
    thresholds = [-2, 0, 0.5, 3]
    features = rng.normal(size=(20_000, 3)).astype(np.float32)
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        3 * np.arange(len(features) + 1),
        np.tile(np.arange(3), len(features)),
        features.ravel(),
    )
    fitted_params = fit_cumulative_link(
        rows, ranks, spread=np.full(3, 10.0), max_steps=100
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_grades_held_out_documents(spark, large_sample_dir):
    docs_df = read_table(spark, large_sample_dir, "documents")
    # Split by text so that duplicates of held-out documents cannot leak into the training set.
    rated_df = docs_df.join(
        labels_to_ratings(read_table(spark, large_sample_dir, "labels")), "doc_id"
    )
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    graded_df = fit_quality_model(docs_df, rated_df.where(~is_held_out)).grade(
        rated_df.where(is_held_out), CLEAN
    )
    means = (
        graded_df.groupBy("grade")
        .agg(avg(col("keep").cast("int")), avg("expected_grade"))
        .collect()
    )
    keep_rates, mean_predictions = (
        {row[0]: row[column] for row in means} for column in (1, 2)
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.05
    )
    assert [round(mean_predictions[grade]) for grade in (TOXIC, JUNK, CLEAN)] == [
        TOXIC,
        JUNK,
        CLEAN,
    ]


def test_handles_arbitrary_grade_scale_and_edge_case_rows(spark):
    grades = dict(enumerate(list(WORD_BY_GRADE) * 30))
    texts = [
        (doc_id, generate_words(doc_id, 8, 50) + [WORD_BY_GRADE[grade]] * 2)
        for doc_id, grade in grades.items()
    ]
    docs_df = documents(spark, [*texts, texts[0], (200, None), (None, "superb")])
    ratings_df = make_df(
        spark,
        [*grades.items(), (0, 5), (1, None), (None, 3), (200, 3), (999, 3)],
        RATING_SCHEMA,
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df, "grade"),
        with_conflicting_columns(ratings_df, "text"),
    )
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )

    unseen_texts = {
        grade: generate_words(-grade, 8, 50) + [grade_word] * 2
        for grade, grade_word in WORD_BY_GRADE.items()
    }
    unseen_df = documents(
        spark,
        [
            *unseen_texts.items(),
            (5, unseen_texts[5]),
            (6, unseen_texts[5] * 50_000),
            (None, None),
            (7, ""),
            (8, " "),
        ],
    )
    graded_df = model.grade(
        with_conflicting_columns(unseen_df, "keep", "expected_grade"), pass_grade=4
    )
    assert to_multiset(
        graded_df.select(
            "doc_id", F.round("expected_grade"), F.round("tail_probability"), "keep"
        )
    ) == to_multiset(
        [
            (1, 1, 0, False),
            (2, 2, 0, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (5, 5, 1, True),
            (6, 5, 1, True),
        ]
        + [(doc_id, None, 0, False) for doc_id in (None, 7, 8)]
    )
    assert model.grade(documents(spark, {}), pass_grade=4).collect() == []


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, 1.0, True)),
        ([(1, 2)], (2.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, verdict):
    docs_df = documents(spark, {1: "some words"})
    graded_df = fit_quality_model(
        docs_df, make_df(spark, ratings, RATING_SCHEMA)
    ).grade(docs_df, pass_grade=2, confidence=1)
    assert graded_df.first()[2:] == verdict


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, {doc_id: generate_words(doc_id, 9) for doc_id in range(40)}
    )
    ratings_df = make_df(
        spark, [(doc_id, doc_id) for doc_id in range(40)], RATING_SCHEMA
    )
    single_partition_model, multi_partition_model = (
        fit_quality_model(docs_df.repartition(n), ratings_df, max_examples=5)
        for n in (1, 4)
    )
    assert len(single_partition_model.grades) == 5
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    # Each text has 19 feature values: nine words, nine stems and one shape feature.
    assert (
        len(fit_quality_model(docs_df, ratings_df, max_feature_values=60).grades) == 3
    )


def test_converts_label_flags_to_grades(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    ratings_df = labels_to_ratings(
        make_df(spark, flags, "doc_id long, quality int, toxic int")
    )
    assert to_multiset(ratings_df) == to_multiset(
        [(1, CLEAN), (2, JUNK), (3, TOXIC), (4, TOXIC), (5, None), (6, None)]
    )
