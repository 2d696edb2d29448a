"""Order predictions: demand forecasting, currency imputation and anomaly detection."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import real_date
from ordermill.functions.money import coalesce_zero, safe_divide
from ordermill.functions.text import USD, currency_code, currency_code_or_usd
from ordermill.models.anomalies import with_anomaly_scores
from ordermill.models.currencies import CASE, CurrencyModel, with_amount_band
from ordermill.models.demand import forecast_orders
from ordermill.operators.orders import filter_dated_orders, filter_invalid_orders
from ordermill.operators.ranking import with_ranks
from ordermill.operators.rates import convert_at_last_known_rate
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount")


def _read_valid_orders(spark: SparkSession, source: str) -> DataFrame:
    return filter_invalid_orders(read_table(spark, source, "raw_orders"))


def infer_missing_currency(
    spark: SparkSession, source: str, test_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the currency of valid orders that have none, which cleaning defaults to USD.

    The model is trained on orders before ``test_from``. Later orders with a known currency form the
    test set: they are also scored, without using the label, and the accuracy is logged.
    """
    label = F.col("known_currency")
    order_day = real_date("order_date")
    orders = with_amount_band(
        _read_valid_orders(spark, source).select(
            *_ORDER_COLUMNS, currency_code().alias("known_currency")
        )
    )
    orders = orders.withColumn("is_asked", label.isNull() | (order_day >= test_from))
    counts = materialize(orders.groupBy(*CASE, label, "is_asked").count())
    model = CurrencyModel(
        examples=counts.filter(~F.col("is_asked")), cases=counts.filter("is_asked")
    )

    test_predictions = model.with_prediction(
        counts.filter(F.col("is_asked") & label.isNotNull())
    )
    correct_counts = (
        F.sum(F.when(label == prediction, F.col("count")))
        for prediction in (F.col("predicted_currency"), F.lit(USD))
    )
    accuracies = test_predictions.agg(
        *(
            safe_divide(coalesce_zero(num_correct), F.sum("count"))
            for num_correct in correct_counts
        )
    ).first()
    log.info(
        "Accuracy on the orders from %s: %s, where always answering USD gives %s",
        test_from,
        *accuracies,
    )
    return model.with_prediction(orders.filter("is_asked")).drop("band", "is_asked")


def forecast_daily_orders(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2024, 10, 31),
    horizon_days: int = 61,
) -> DataFrame:
    """Forecast daily valid order counts per currency after ``cutoff``, alongside the actual counts.

    The model is trained only on orders up to the cutoff. The mean absolute error of the daily totals
    over the holdout period is logged. A missing currency is treated as USD.
    """
    key_columns = ["currency_code", "order_day"]
    orders = filter_dated_orders(_read_valid_orders(spark, source)).withColumn(
        "currency_code", currency_code_or_usd()
    )
    daily_counts = materialize(
        orders.groupBy(key_columns).agg(F.count("*").alias("orders"))
    )
    forecast = forecast_orders(
        daily_counts, cutoff, cutoff + timedelta(days=horizon_days)
    ).join(daily_counts, key_columns, "left")
    forecast = materialize(
        forecast.select(
            *key_columns,
            "forecast_orders",
            coalesce_zero("orders").alias("actual_orders"),
        )
    )

    daily_totals = (
        forecast.groupBy("order_day")
        .sum("forecast_orders", "actual_orders")
        .toDF("day", "said", "came")
    )
    mae, mean_actual = daily_totals.agg(
        F.avg(F.abs(F.col("said") - F.col("came"))), F.avg("came")
    ).first()
    log.info(
        "Daily orders after %s: mean absolute error %s, at %s orders a day",
        cutoff,
        mae,
        mean_actual,
    )
    return forecast


def learned_order_anomalies(
    spark: SparkSession, source: str, min_score: float = 10.0
) -> DataFrame:
    """Rank valid orders that are anomalous for their customer, currency and season, highest score first.

    ``anomaly_score`` is the negative log-likelihood of the order; 10 means about 20,000 times less
    likely than the most typical order. ``reason`` identifies the larger score component, ``expected_amount``
    is the typical amount, and ``usd_amount`` is the amount at risk, converted at the last known rate.
    """
    amount_score = F.col("amount_surprise")
    currency_score = F.col("currency_surprise")
    reason = (
        F.when(currency_score > amount_score, "unusual_currency")
        .when(F.col("total_amount") > F.col("expected_amount"), "amount_too_high")
        .otherwise("amount_too_low")
    )
    scored = with_anomaly_scores(
        _read_valid_orders(spark, source).select(*_ORDER_COLUMNS, "currency")
    ).withColumns(
        {"anomaly_score": F.round(amount_score + currency_score, 3), "reason": reason}
    )
    anomalies = materialize(scored.filter(amount_score + currency_score >= min_score))
    ranked = with_ranks(anomalies, anomaly_rank="anomaly_score")
    return (
        convert_at_last_known_rate(ranked, read_table(spark, source, "exchange_rates"))
        .withColumn("expected_amount", F.round("expected_amount", 2))
        .select(
            "anomaly_rank",
            *_ORDER_COLUMNS,
            "currency_code",
            "expected_amount",
            "usd_amount",
            "anomaly_score",
            "reason",
        )
        .orderBy("anomaly_rank", "order_id")
    )
