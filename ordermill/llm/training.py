"""Sample labelled documents for model training."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import annotate
from ordermill.operators.ranking import first_per_group

MAX_TRAINING_ROWS = 20_000

_HASH_BUCKETS = 2**52


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% evaluation holdout; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_training_set(
    documents: DataFrame,
    labels: DataFrame,
    featurize: Callable[[list[bytes]], np.ndarray],
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and ``quality`` labels for up to ``max_rows`` documents, sampled and ordered by id hash.

    ``featurize`` runs on the executors, so features are collected rather than raw text. Labels with a null
    id or a value other than 0 or 1 are ignored. Multiple labels for an id are averaged into one row.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    # Downsample first so the sort does not fetch ``max_rows`` labels from every partition.
    fraction = min(1.0, 2 * max_rows / max(mean_labels.count(), 1))
    candidates = mean_labels.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), _HASH_BUCKETS)
    ).filter(F.col("draw") < fraction * _HASH_BUCKETS)
    sampled_labels = F.broadcast(candidates.orderBy("draw", "doc_id").limit(max_rows))
    num_features = featurize([b""]).shape[1]

    def extract_features(texts: list[bytes]) -> list[pa.Array]:
        values = featurize(texts).astype(np.float32).ravel()
        return [
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * num_features, values
            )
        ]

    sample = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    featurized = annotate(
        sample, "text", "features array<float>", extract_features
    ).drop("text")
    table = (
        first_per_group(featurized, ["doc_id"], [F.col("features")])
        .toArrow()
        .sort_by("draw")
    )
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features),
        table["label"].to_numpy(),
    )
