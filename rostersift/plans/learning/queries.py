"""Queries that train models on the dataset's tables. Supervised models log and save their held-out metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans.learning.anomalies import score_anomalies
from rostersift.plans.learning.bands import fit_salary_bands
from rostersift.plans.learning.departments import (
    evaluate_department_predictions,
    predict_departments,
)
from rostersift.plans.learning.matching import (
    evaluate_matches,
    propose_pairs,
    score_pairs,
)
from rostersift.plans.learning.rules import compare_rules, learn_rules
from rostersift.plans.learning.salaries import (
    predict_salaries,
    evaluate_salary_predictions,
)
from rostersift.plans.schema import (
    AS_OF,
    CURRENT_EXTRACT,
    PRIOR_EXTRACT,
    REVIEWS,
    STORED,
)
from rostersift.sources.tables import Warehouse
from rostersift.workspace import frees_steps, materialize

log = logging.getLogger(__name__)


@frees_steps
def impute_salary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Predict a salary for every stored row from its job, location and tenure."""
    predictions = materialize(predict_salaries(STORED.read(spark, data_dir), as_of))
    _report_quality(
        evaluate_salary_predictions(predictions), "salary_model_quality", output
    )
    return predictions


@frees_steps
def impute_department(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a department for every stored row, to impute missing values and cross-check existing ones."""
    predictions = predict_departments(STORED.read(spark, data_dir))
    _report_quality(
        evaluate_department_predictions(predictions), "department_model_quality", output
    )
    return predictions


@frees_steps
def match_duplicate_persons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each pair of raw records in the review queue by the probability that a reviewer would label it a match."""
    scores = score_pairs(
        REVIEWS.read(spark, data_dir), CURRENT_EXTRACT.read(spark, data_dir)
    )
    _report_quality(evaluate_matches(scores), "match_model_quality", output)
    return scores


@frees_steps
def propose_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate duplicates not queued for review, and return the most likely match for each raw record."""
    return propose_pairs(
        REVIEWS.read(spark, data_dir), CURRENT_EXTRACT.read(spark, data_dir)
    )


@frees_steps
def learn_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three bands to the actual salaries, for comparison with the fixed thresholds."""
    return fit_salary_bands(STORED.read(spark, data_dir))


@frees_steps
def record_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank the valid stored records by an anomaly score over salary, age, tenure, job and location."""
    return score_anomalies(STORED.read(spark, data_dir), as_of)


@frees_steps
def suggest_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules for every column from the prior extract, and validate the current extract against them."""
    prior = PRIOR_EXTRACT.read(spark, data_dir)
    return compare_rules(
        learn_rules(prior), prior, CURRENT_EXTRACT.read(spark, data_dir)
    )


def _report_quality(metrics: DataFrame, table_name: str, output: str | None) -> None:
    table = Warehouse(metrics.sparkSession, output).table(table_name)
    table.replace(metrics)
    log.info("%s: %s", table_name, table.read().first().asDict())
