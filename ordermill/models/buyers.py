"""Predict customer churn and spend over the coming months from history up to the cutoff.

Training features are computed as of one horizon before the cutoff, and labels cover the period from
then until the cutoff. This prevents data after the cutoff from leaking into predictions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import round_to_cents, coalesce_zero
from ordermill.models.regression import fit_regression
from ordermill.sources.scratch import materialize

_RECENT_DAYS = (30, 90, 180, 365)


def build_buyer_snapshots(
    customer_days: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build per-buyer snapshots as of one horizon before the cutoff and as of the cutoff.

    Both include the labels ``churned`` and ``actual_usd`` for the following horizon. The input should be
    partitioned by buyer, as returned by :func:`~ordermill.operators.orders.customer_days`; otherwise every
    task holds partial aggregates for nearly every buyer.
    """
    days_ago = F.col("ago")
    training_cutoff = cutoff - timedelta(days=horizon_days)
    in_history = days_ago >= 0
    in_horizon = days_ago.between(-horizon_days, -1)
    snapshots = materialize(
        customer_days.withColumn("seen_on", F.explode(F.lit([training_cutoff, cutoff])))
        .withColumn("ago", F.datediff("seen_on", "order_day"))
        .groupBy("customer_id", "seen_on")
        .agg(
            F.min(F.when(in_history, days_ago)).alias("recency"),
            F.max(days_ago).alias("tenure"),
            F.count_if(in_history).alias("visits"),
            *(
                F.count_if(days_ago.between(0, days - 1)).alias(f"visits_{days}")
                for days in _RECENT_DAYS
            ),
            F.avg(F.when(in_history, F.log1p(F.greatest("usd", F.lit(0))))).alias(
                "log_basket"
            ),
            (F.count_if(in_horizon) == 0).alias("churned"),
            round_to_cents(
                coalesce_zero(F.sum(F.when(in_horizon, F.col("usd"))))
            ).alias("actual_usd"),
        )
        .filter(F.col("visits") > 0)
    )
    return snapshots.filter(F.col("seen_on") == training_cutoff), snapshots.filter(
        F.col("seen_on") == cutoff
    )


def _build_features() -> list[Column]:
    recency = F.col("recency")
    visits = F.col("visits")
    # Visits per day over the active period, padded by a month so the rate is defined for a single visit.
    visit_rate = visits / (F.col("tenure") - recency + 30)
    missed_visits = F.log1p(recency * visit_rate)
    return [
        F.log1p(recency),
        F.log1p("tenure"),
        F.log(visits),
        visits == 1,
        F.log(visit_rate),
        missed_visits,
        missed_visits / visits,
        F.col("log_basket"),
        F.col("log_basket") / visits,
        1 / visits,
        *(F.log1p(f"visits_{days}") for days in _RECENT_DAYS),
    ]


def fit_churn(training_df: DataFrame) -> Column:
    """Fit a churn model and return the probability that a buyer places no order within the horizon."""
    return fit_regression(training_df, _build_features(), F.col("churned"), "binomial")


def fit_spend(training_df: DataFrame) -> Column:
    """Fit a two-part spend model and return a buyer's typical USD spend within the horizon.

    Purchase probability and log spend given a purchase are fitted separately. Their product estimates
    expected log spend, so predictions rank customers well but do not sum to expected revenue.
    """
    log_spend = F.log1p(F.greatest("actual_usd", F.lit(0.0)))
    conditional_log_spend = fit_regression(
        training_df.filter(~F.col("churned")), _build_features(), log_spend, "gaussian"
    )
    # The cap is far above any real amount and only prevents overflow.
    return F.expm1(
        (1 - fit_churn(training_df))
        * F.least(F.greatest(conditional_log_spend, F.lit(0.0)), F.lit(50.0))
    )
