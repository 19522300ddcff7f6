"""Predict each record's department with a decision list classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    explode,
    max_by,
    struct,
    when,
)

from rostersift.functions.text import is_blank
from rostersift.operators.skew import skew_join
from rostersift.plans.learning.features import build_feature_terms, is_held_out
from rostersift.workspace import materialize

DEPARTMENT_FEATURES = ("job_title", "salary_band", "state")
# Added to each rule's error count as smoothing, so rules with low support get lower confidence.
ERROR_PSEUDOCOUNT = 3


def predict_departments(employees: DataFrame) -> DataFrame:
    """Return each row's ``predicted_department``, with the smoothed precision of the applied rule as ``confidence``.

    The model is a decision list (Yarowsky, 1994), trained on rows that have a department and are not
    ``held_out``. Each feature, such as a job title token, maps to its most frequent department, and
    each record uses its highest-confidence rule. Rules are stored in a DataFrame, so the model scales
    to any number of titles and departments.
    """
    has_label = ~is_blank(col("department"))
    held_out = has_label & is_held_out(col("employee_id"))
    examples = employees.select(
        "employee_id",
        "department",
        held_out.alias("held_out"),
        struct(*DEPARTMENT_FEATURES).alias("case"),
    )
    training_label = when(has_label & ~col("held_out"), col("department")).alias(
        "taught"
    )
    # All records share an empty-string feature, which provides the most frequent department as a fallback.
    feature = explode(array_append(build_feature_terms(DEPARTMENT_FEATURES), ""))
    feature_counts = materialize(
        examples.groupBy("case", training_label).count()
    ).withColumn("clue", feature)

    matched_rules = skew_join(
        feature_counts, materialize(_learn_rules(feature_counts)), ["clue"]
    )
    best_rules = materialize(
        matched_rules.groupBy("case").agg(F.max("rule").alias("rule"))
    )
    return skew_join(examples, best_rules, ["case"], "left").selectExpr(
        "employee_id",
        "department",
        "held_out",
        "rule.department AS predicted_department",
        "rule.confidence",
    )


def evaluate_department_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size of the holdout set and the prediction accuracy on it."""
    is_correct = (col("predicted_department") == col("department")).cast("int")
    return predictions.where("held_out").agg(
        count("*").alias("held_out_rows"), avg(is_correct).alias("accuracy")
    )


def _learn_rules(feature_counts: DataFrame) -> DataFrame:
    """Return one ``rule`` per feature (``clue``), predicting its most frequent training label (``taught``).

    Confidence is the first struct field, so rules sort by confidence.
    """
    label_counts = (
        feature_counts.where("taught IS NOT NULL")
        .groupBy("clue", "taught")
        .agg(F.sum("count").alias("votes"))
    )
    confidence = F.max("votes") / (F.sum("votes") + ERROR_PSEUDOCOUNT)
    department = max_by("taught", struct("votes", "taught"))
    rule = struct(confidence.alias("confidence"), department.alias("department"))
    return label_counts.groupBy("clue").agg(rule.alias("rule"))
