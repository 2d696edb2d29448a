"""Predict an order's currency from its customer and amount band with naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import coalesce_zero
from ordermill.functions.text import USD
from ordermill.operators.joins import join_lookup
from ordermill.operators.ranking import first_per_group
from ordermill.sources.scratch import materialize

# Weight, in orders, of the global prior relative to a customer's own history.
GLOBAL_PRIOR_ORDERS = 0.3
# Additive smoothing for amount bands not observed in a currency.
UNSEEN_PSEUDOCOUNT = 0.5
BANDS_PER_LOG_UNIT = 3

# The model's feature columns.
CASE = ["customer_id", "band"]


def with_amount_band(orders: DataFrame) -> DataFrame:
    """Add ``band``, the log-scale bucket of each positive amount."""
    return orders.withColumn(
        "band", F.floor(F.log("total_amount") * BANDS_PER_LOG_UNIT)
    )


def _count_by(counts: DataFrame, output_col: str, *group_keys: str) -> DataFrame:
    return counts.groupBy(*group_keys).agg(F.sum("count").alias(output_col))


class CurrencyModel:
    """Predictions for ``cases``, trained on a materialized ``count`` of examples per ``CASE`` and ``known_currency``.

    Among currencies a customer has never used, the most common one in the amount band always scores highest.
    The band's most common currency is therefore the default, and only per-customer overrides are stored.
    """

    def __init__(self, examples: DataFrame, cases: DataFrame):
        examples = examples.withColumnRenamed("known_currency", "code")
        band_counts = materialize(_count_by(examples, "count", "code", "band"))
        prior_score = (
            GLOBAL_PRIOR_ORDERS
            * coalesce_zero("count")
            / (_count_by(band_counts, "all").first()[0] or 1)
        )
        band_defaults = first_per_group(
            band_counts, ["band"], [F.desc("count"), F.col("code")]
        )
        self._usual = band_defaults.select(
            "band", F.col("code").alias("_usual"), prior_score.alias("_to_beat")
        )

        customer_counts = _count_by(examples, "own", "customer_id", "code")
        candidates = materialize(
            cases.select(CASE).distinct().join(customer_counts, "customer_id")
        )
        candidates = join_lookup(
            candidates, _count_by(band_counts, "in_code", "code"), ["code"]
        )
        candidates = join_lookup(candidates, band_counts, ["code", "band"], "left")
        score = (
            F.col("own")
            * (coalesce_zero("count") + UNSEEN_PSEUDOCOUNT)
            / F.col("in_code")
            + prior_score
        )
        above_default = join_lookup(candidates, self._usual, ["band"], "left").filter(
            score > coalesce_zero("_to_beat")
        )
        top_candidates = first_per_group(
            above_default, CASE, [score.desc(), F.col("code")]
        )
        overrides = top_candidates.filter(~F.equal_null("code", "_usual"))
        self._habits = materialize(
            overrides.select(*CASE, F.col("code").alias("_habit"))
        )

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_currency`` to rows covered by the model's ``cases``, falling back to USD."""
        joined = join_lookup(
            join_lookup(df, self._usual, ["band"], "left"), self._habits, CASE, "left"
        )
        return joined.select(
            *df.columns,
            F.coalesce("_habit", "_usual", F.lit(USD)).alias("predicted_currency"),
        )
