"""Generalized linear models fitted with Spark ML and applied as plain column expressions.

Unlike tree ensembles, they need only a few passes and no random sampling, so the same training data
produces the same model regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal regularization to keep coefficients finite under collinearity or perfect separation.
RIDGE_PENALTY = 1e-4

_INVERSE_LINKS = {
    "gaussian": lambda eta: eta,
    "binomial": lambda eta: 1 / (1 + F.exp(-eta)),
    "poisson": F.exp,
}


def fit_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM and return its prediction as a column expression over ``features``, which must not be null.

    If all labels are equal, predict that label. If the input is empty, predict the inverse link of 0.
    """
    features = [feature.cast("double") for feature in features]
    assembled = training_df.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    assembled.persist()
    try:
        min_label, max_label = assembled.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return (
                _INVERSE_LINKS[family](F.lit(0.0))
                if min_label is None
                else F.lit(min_label)
            )
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-4
        ).fit(assembled)
    finally:
        assembled.unpersist()
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return _INVERSE_LINKS[family](sum(terms, F.lit(model.intercept)))
