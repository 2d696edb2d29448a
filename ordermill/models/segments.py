"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 300


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Add ``segment`` to a materialized DataFrame, numbered from 1 by ascending mean log of the last feature.

    Features are log-transformed and standardized to unit variance, so that neither their units
    nor a few very large accounts dominate the clustering.
    """
    log_features = [
        F.log1p(F.greatest(feature_col, F.lit(0))) for feature_col in feature_cols
    ]
    moments = (F.array(*map(agg_fn, log_features)) for agg_fn in (F.avg, F.stddev_pop))
    row_count, means, stddevs = df.agg(F.count("*"), *moments).first()
    if not row_count:
        return df.withColumn("segment", F.lit(1))
    scaled = [
        (feature - mean) / max(stddev, 1e-6)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    assembled = df.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.005).fit(
        assembled
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The segments were still moving after {MAX_ITERATIONS} passes"
        )
    clustered = model.transform(assembled)

    ranked_clusters = sorted(
        clustered.groupBy("prediction").agg(F.avg(log_features[-1])).collect(),
        key=lambda row: row[1],
    )
    segment = F.array_position(
        F.lit([row.prediction for row in ranked_clusters]), F.col("prediction")
    )
    return clustered.select(*df.columns, segment.cast("int").alias("segment"))
