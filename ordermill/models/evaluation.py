"""Evaluate predictions on holdout data against the best constant baseline."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassificationMetrics(NamedTuple):
    """ROC AUC, and the Brier scores of the model and the best constant baseline."""

    rows: int
    auc: float = math.nan
    brier: float = math.nan
    constant_brier: float = math.nan


class RegressionMetrics(NamedTuple):
    """Root mean squared error of the model and the best constant baseline."""

    rows: int
    rmse: float | None
    constant_rmse: float | None


def evaluate_classification(
    df: DataFrame, probability_col: str, label_col: str
) -> ClassificationMetrics:
    """Compute classification metrics, ignoring rows with a missing probability or label."""
    labelled = df.select(
        F.col(probability_col).alias("said"),
        F.col(label_col).cast("double").alias("label"),
    ).dropna()
    error = F.col("said") - F.col("label")
    count, brier, base_rate = labelled.agg(
        F.count("*"), F.avg(error * error), F.avg("label")
    ).first()
    if not count:
        return ClassificationMetrics(0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="said", numBins=0)
    return ClassificationMetrics(
        count,
        evaluator.evaluate(labelled) if 0 < base_rate < 1 else math.nan,
        brier,
        base_rate * (1 - base_rate),
    )


def evaluate_regression(
    df: DataFrame, predicted: Column, actual: Column
) -> RegressionMetrics:
    """Compute regression metrics from predicted and actual values."""
    rmse = F.sqrt(F.avg(F.pow(predicted - actual, 2)))
    return RegressionMetrics(*df.agg(F.count("*"), rmse, F.stddev_pop(actual)).first())
