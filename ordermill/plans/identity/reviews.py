"""Duplicate account matching trained on manually reviewed account pairs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.models.evaluation import evaluate_classification
from ordermill.models.matching import PAIR_COLUMNS, fit_match, with_match_features
from ordermill.sources.raw import read_table

log = logging.getLogger(__name__)


def match_duplicate_customers(
    spark: SparkSession, source: str, test_from: date = date(2024, 11, 1)
) -> DataFrame:
    """Estimate the probability that each reviewed pair of existing accounts belongs to the same person.

    Rule-based matching fails because relatives share phones and unrelated people share names. The model
    is trained on reviews before ``test_from``; evaluation metrics on reviews from that date on are logged.
    """
    reviews = read_table(spark, source, "match_reviews").withColumn(
        "is_test", F.col("reviewed_on") >= test_from
    )
    pairs = with_match_features(reviews, read_table(spark, source, "raw_customers"))
    probability = fit_match(
        pairs.filter(~F.col("is_test") & F.isnotnull("same_person"))
    )
    scored = pairs.select(
        "review_id",
        *PAIR_COLUMNS,
        "same_person",
        "is_test",
        probability.alias("match_probability"),
    )
    metrics = evaluate_classification(
        scored.filter("is_test"), "match_probability", "same_person"
    )
    log.info("Reviews from %s: %s", test_from, metrics)
    return scored
