"""Customer-level predictions. All jobs cover the non-null customer ids in facts with a valid date."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    date_to_month_index,
    signup_cohort,
)
from ordermill.models.buyers import build_buyer_snapshots, fit_churn, fit_spend
from ordermill.models.evaluation import evaluate_regression, evaluate_classification
from ordermill.models.inactivity import (
    LAST_STATE,
    compute_order_gaps,
    compute_state_values,
)
from ordermill.models.purchases import (
    DAYS_PER_YEAR,
    HISTORY_COLUMNS,
    PurchaseModel,
    build_purchase_histories,
)
from ordermill.models.segments import with_segments
from ordermill.models.spend import SpendModel
from ordermill.operators.joins import repartition_for_compute
from ordermill.operators.lifetime_value import compute_rfm_measures
from ordermill.operators.orders import customer_days, customer_months
from ordermill.plans.cleaned import read_customers, read_facts
from ordermill.plans.rates.repair import convert_orders_last_known_rate
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

# The default holdout period is the last six months of the extract.
CUTOFF = date(2024, 6, 30)
HORIZON_DAYS = (LAST_DAY - CUTOFF).days


def _build_snapshots(
    spark: SparkSession, source: str, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    daily_activity = customer_days(
        read_facts(spark, source), cutoff + timedelta(days=horizon_days)
    )
    return build_buyer_snapshots(daily_activity, cutoff, horizon_days)


def predict_customer_churn(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each buyer's churn probability and actual outcome (no order within ``horizon_days`` after ``cutoff``).

    The model is trained only on orders up to the cutoff. Holdout metrics are logged.
    """
    training_set, buyers = _build_snapshots(spark, source, cutoff, horizon_days)
    predictions = buyers.select(
        "customer_id", fit_churn(training_set).alias("churn_probability"), "churned"
    )
    log.info(
        "Churn after %s: %s",
        cutoff,
        evaluate_classification(predictions, "churn_probability", "churned"),
    )
    return predictions


def predict_customer_spend(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each buyer's typical spend within ``horizon_days`` after ``cutoff``, alongside their actual spend.

    The model is trained only on orders up to the cutoff. Holdout error, measured on log-transformed
    USD amounts, is logged. For predictions that sum to revenue, see :func:`probabilistic_clv`.
    """
    training_set, buyers = _build_snapshots(spark, source, cutoff, horizon_days)
    predictions = buyers.select(
        "customer_id", fit_spend(training_set).alias("predicted_usd"), "actual_usd"
    )
    metrics = evaluate_regression(
        predictions, F.log1p("predicted_usd"), F.log1p("actual_usd")
    )
    log.info("Log spend after %s: %s", cutoff, metrics)
    return predictions


def customer_value_segments(
    spark: SparkSession,
    source: str,
    as_of: date = LAST_DAY,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM); segment 1 has the lowest spend."""
    rfm = materialize(compute_rfm_measures(read_facts(spark, source), as_of))
    return with_segments(
        rfm, ["recency_days", "frequency", "monetary_usd"], segments, seed
    )


def customer_alive_probability(
    spark: SparkSession, source: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Estimate the probability that each buyer is still active, using one BG/NBD model fitted to all buyers.

    Churn is not observed directly, so it is inferred from inactivity: a month without orders is a strong
    signal for a weekly buyer but not for a yearly one. Every row includes the fitted parameters.
    """
    histories = build_purchase_histories(
        customer_days(read_facts(spark, source), as_of), as_of
    )
    histories = materialize(histories.select("customer_id", *HISTORY_COLUMNS))
    model = PurchaseModel.fit(histories)
    log.info("Fitted %s", model)
    parameters = {name: F.lit(value) for name, value in model._asdict().items()}
    return histories.withColumns({**parameters, "p_alive": model.p_alive()})


def probabilistic_clv(
    spark: SparkSession,
    source: str,
    as_of: date = LAST_DAY,
    years: float = 3.0,
    yearly_discount: float = 0.1,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast discounted customer lifetime value over the next ``years``, with a prediction interval.

    Combines a purchase frequency model with a spend model. ``expected_value_usd`` sums to a revenue
    forecast for existing buyers. Each customer's value lies between ``low_value_usd`` and
    ``high_value_usd`` with probability ``coverage``. Orders are converted at the last known rate so
    that missing rates do not distort spend.

    The models start at a customer's first purchase. An account without a dated purchase is therefore
    valued at 0, and its ``p_alive`` and ``usd_per_purchase`` are null.
    """
    daily_activity = customer_days(convert_orders_last_known_rate(spark, source), as_of)
    customers = read_customers(spark, source).select(
        "customer_id", signup_cohort().alias("customer_cohort")
    )
    accounts = customers.filter(F.isnotnull("customer_id")).join(
        build_purchase_histories(daily_activity, as_of), "customer_id", "left"
    )
    accounts = materialize(repartition_for_compute(accounts, "customer_id"))
    histories = accounts.filter(F.isnotnull("repeat_days"))
    purchase_model = PurchaseModel.fit(histories)
    spend_model = SpendModel.fit(histories)
    log.info("Fitted %s and %s", purchase_model, spend_model)
    usd_columns = {
        "past_value_usd": F.col("usd"),
        "usd_per_purchase": spend_model.usd_per_purchase(),
        "expected_value_usd": spend_model.expected_value(),
        "low_value_usd": spend_model.value_quantile((1 - coverage) / 2),
        "high_value_usd": spend_model.value_quantile((1 + coverage) / 2),
    }
    buyers = purchase_model.forecast(
        histories, years * DAYS_PER_YEAR, yearly_discount
    ).select(
        "customer_id",
        "customer_cohort",
        "p_alive",
        F.col("purchases").alias("expected_purchases"),
        *(F.round(value, 2).alias(name) for name, value in usd_columns.items()),
    )
    zero_columns = (
        F.lit(0.0).alias(name)
        for name in ("expected_purchases", *usd_columns)
        if name != "usd_per_purchase"
    )
    non_buyers = accounts.filter(F.isnull("repeat_days")).select(
        "customer_id", "customer_cohort", *zero_columns
    )
    return buyers.unionByName(non_buyers, allowMissingColumns=True)


def markov_lifetime_value(
    spark: SparkSession,
    source: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    monthly_discount: float = 0.99,
) -> DataFrame:
    """Estimate each buyer's future value from their ``state``, the months since their last order (capped at 12).

    Repurchase rates and spend per state, observed between the months of ``first`` and ``last``, are
    projected over an infinite horizon. The model makes no distributional assumptions, so it serves as a
    cross-check for :func:`probabilistic_clv`.
    """
    monthly_activity = customer_months(read_facts(spark, source), last).filter(
        F.col("month") >= date_to_month_index(first)
    )
    order_gaps = materialize(
        compute_order_gaps(monthly_activity, date_to_month_index(last))
    )
    state_values = F.lit(compute_state_values(order_gaps, monthly_discount))
    state = F.least("months", F.lit(LAST_STATE))
    open_gaps = order_gaps.filter(F.isnull("usd"))
    return open_gaps.select(
        "customer_id",
        state.alias("state"),
        state_values[state].alias("future_value_usd"),
    )
