"""Regression model for imputing missing salaries."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from rostersift.functions.dates import whole_years
from rostersift.functions.text import folded
from rostersift.operators.skew import skew_join
from rostersift.plans.learning.features import build_feature_terms, is_held_out
from rostersift.workspace import materialize, materialize_with_metrics

SALARY_FEATURES = ("job_title", "department", "state", "status")
# Tenure is encoded as one term per two-year bucket, plus one overflow bucket beyond this many years.
MAX_TENURE_YEARS = 50
# A salary that differs from its initial prediction by more than this factor is treated as a unit error or typo.
OUTLIER_FACTOR = 2
# Examples required for a per-title bias correction, so that the median is robust to one bad value.
MIN_TITLE_EXAMPLES = 3

_TRAINING_FILTER = "salary > 0 AND NOT held_out"


def predict_salaries(
    employees: DataFrame, as_of: date, model_size: int = 512
) -> DataFrame:
    """Return a ``predicted_salary`` for every row, training on the positive salaries that are not ``held_out``.

    Salary is modelled as a product of factors for title, location and tenure: a ridge regression on
    log salary, refitted without the outliers found by the first fit. A lookup table of per-title
    bias corrections captures the differences that ``model_size`` weights cannot represent.
    """
    tenure_years = whole_years(col("hire_date"), as_of)
    tenure_bucket = when(
        tenure_years >= 0, floor(least(tenure_years, lit(MAX_TENURE_YEARS + 2)) / 2)
    ).alias("service")
    held_out = coalesce(col("salary") > 0, lit(False)) & is_held_out(col("employee_id"))
    rows = employees.select(
        "employee_id",
        "salary",
        held_out.alias("held_out"),
        struct(*SALARY_FEATURES, tenure_bucket).alias("case"),
    )
    # Group by salary magnitude as well as feature combination, so that outliers can be filtered out later.
    log_salary = when(expr(_TRAINING_FILTER), log("salary"))
    examples = rows.groupBy("case", floor(log_salary * 2).alias("magnitude")).agg(
        avg(log_salary).alias("label"), count("*").alias("weight")
    )
    predictions = _fit_and_predict(_with_features(examples, model_size))
    return skew_join(rows, materialize(predictions.distinct()), ["case"]).drop("case")


def evaluate_salary_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out median absolute error of the model and of a median-salary baseline."""
    median_salary = (
        predictions.where(_TRAINING_FILTER)
        .agg(percentile_approx("salary", 0.5))
        .first()[0]
    )
    estimates = {
        "model_error": col("predicted_salary"),
        "baseline_error": lit(median_salary).cast("double"),
    }
    errors = (
        percentile_approx(F.abs(estimate - col("salary")), 0.5).alias(name)
        for name, estimate in estimates.items()
    )
    return predictions.where("held_out").agg(count("*").alias("held_out_rows"), *errors)


def _with_features(examples: DataFrame, size: int) -> DataFrame:
    """Hash each example's terms into a ``features`` vector, which keeps the model size independent of the data.

    Tenure is encoded cumulatively, with one term per bucket reached, so salary can grow at a varying
    rate. Each term is hashed twice, so that terms stay distinguishable after a single hash collision.
    """
    tenure_buckets = sequence(lit(-1), coalesce("case.service", lit(-1))).cast(
        "array<string>"
    )
    with_terms = examples.withColumn(
        "terms",
        concat(
            build_feature_terms(SALARY_FEATURES),
            _prefix_terms(tenure_buckets, "served="),
        ),
    )
    with_salted_terms = with_terms.withColumn(
        "terms", concat("terms", _prefix_terms(col("terms"), "again:"))
    )
    return (
        HashingTF(inputCol="terms", outputCol="features", numFeatures=size)
        .transform(with_salted_terms)
        .drop("terms")
    )


def _prefix_terms(terms: Column, prefix: str) -> Column:
    return transform(terms, lambda term: concat(lit(prefix), term))


def _fit_and_predict(examples: DataFrame) -> DataFrame:
    """Fit the model and return each example's ``case`` and ``predicted_salary``, clipped to the training range."""
    examples, label_range = materialize_with_metrics(
        examples, low=F.min("label"), high=F.max("label")
    )
    if label_range["low"] == label_range["high"]:
        return examples.select(
            "case", exp(lit(label_range["low"])).alias("predicted_salary")
        )

    regression = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    predictions = regression.fit(examples.where("label IS NOT NULL")).transform(
        examples
    )
    inliers = predictions.where(
        F.abs(col("label") - col("prediction")) <= math.log(OUTLIER_FACTOR)
    )
    if not inliers.isEmpty():
        predictions = regression.fit(inliers.drop("prediction")).transform(examples)
    clipped = least(
        greatest("prediction", lit(label_range["low"])), lit(label_range["high"])
    )
    return _correct_title_bias(predictions).select(
        "case", exp(clipped).alias("predicted_salary")
    )


def _correct_title_bias(predictions: DataFrame) -> DataFrame:
    """Shift each ``prediction`` by the median residual for its job title. Title cardinality is unbounded."""
    with_title = predictions.select(
        "case", folded(col("case.job_title")).alias("title"), "label", "prediction"
    )
    median_residual = percentile_approx(col("label") - col("prediction"), 0.5)
    corrections = with_title.groupBy("title").agg(
        when(count("label") >= MIN_TITLE_EXAMPLES, median_residual).alias("correction")
    )
    with_correction = skew_join(
        with_title, materialize(corrections.dropna()), ["title"], "left"
    )
    return with_correction.withColumn(
        "prediction", expr("prediction + coalesce(correction, 0)")
    )
