"""Anomaly scores for orders, based on currency, month and the customer's other orders.

The log amount is modelled as a baseline per currency and month of the year, plus a per-customer
offset and Gaussian noise. The currency is modelled as a draw from the customer's currency distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import real_date
from ordermill.functions.money import coalesce_zero
from ordermill.functions.text import currency_code_or_usd
from ordermill.operators.joins import join_lookup
from ordermill.sources.scratch import materialize

# Order count at which a month's median has the same weight as the currency-wide baseline.
MONTH_PRIOR_ORDERS = 50
# Weight, in orders, of the global prior on each customer's currency distribution.
GLOBAL_PRIOR_ORDERS = 2.0

_MIN_VARIANCE = 0.01


def _compute_baselines(orders: DataFrame) -> DataFrame:
    """Compute the smoothed median log amount per currency and month, and the order count per currency."""
    # Take the median from a fine-grained histogram, which is small and independent of partitioning.
    group_keys = ["currency_code", "_month"]
    count = F.col("count")
    histogram = orders.groupBy(
        *group_keys, (F.rint(F.log("total_amount") * 100) / 100).alias("level")
    ).count()
    month_window = Window.partitionBy(group_keys)
    monthly_medians = (
        histogram.withColumns(
            {
                "reached": F.sum(count).over(month_window.orderBy("level")),
                "count": F.sum(count).over(month_window),
            }
        )
        .filter(F.col("reached") * 2 >= count)
        .groupBy(*group_keys, count)
        .agg(F.min("level").alias("level"))
    )
    currency_window = Window.partitionBy("currency_code")
    weighted_median = F.col("level") * count
    currency_baseline = F.sum(weighted_median).over(currency_window) / F.sum(
        count
    ).over(currency_window)
    baseline = (weighted_median + currency_baseline * MONTH_PRIOR_ORDERS) / (
        count + MONTH_PRIOR_ORDERS
    )
    return monthly_medians.select(
        *group_keys,
        baseline.alias("_level"),
        F.sum(count).over(currency_window).alias("_in_currency"),
    )


def _habits(orders: DataFrame, residual: Column) -> DataFrame:
    """Compute order counts (``_alike``) per customer and currency, with residual sums over all the customer's orders.

    ``_trimmed`` excludes the highest and lowest residuals so that outliers do not skew the customer's offset.
    The baseline residual, 0, is a candidate for both extremes, which identifies the outlier when orders are few.
    """
    customer_window = Window.partitionBy("customer_id")
    per_currency = orders.groupBy("customer_id", "currency_code").agg(
        F.count("*").alias("_alike"),
        F.sum(residual).alias("sum"),
        F.sum(residual * residual).alias("squares"),
        F.greatest(F.max(residual), F.lit(0)).alias("highest"),
        F.least(F.min(residual), F.lit(0)).alias("lowest"),
    )
    residual_sum = F.sum("sum").over(customer_window)
    return per_currency.select(
        "customer_id",
        "currency_code",
        "_alike",
        F.sum("_alike").over(customer_window).alias("_orders"),
        residual_sum.alias("_sum"),
        F.sum("squares").over(customer_window).alias("_squares"),
        (
            residual_sum
            - F.max("highest").over(customer_window)
            - F.min("lowest").over(customer_window)
        ).alias("_trimmed"),
    )


def with_anomaly_scores(orders: DataFrame) -> DataFrame:
    """Add ``currency_code``, ``expected_amount``, ``amount_surprise`` and ``currency_surprise`` to valid orders.

    Both scores are negative log-likelihoods, so they can be summed. Each order is scored against the
    customer's trimmed history, with shrinkage toward the global baseline for customers with few orders.
    """
    enriched = orders.withColumns(
        {
            "currency_code": currency_code_or_usd(),
            "_month": coalesce_zero(F.month(real_date("order_date"))),
        }
    )
    residual = F.log("total_amount") - F.col("_level")
    enriched = join_lookup(
        enriched, materialize(_compute_baselines(enriched)), ["currency_code", "_month"]
    )
    customer_stats = materialize(_habits(enriched, residual))

    n = F.col("_orders")
    currency_share = F.col("_alike") / F.col("_orders")
    total_orders, total_variance, noise_variance = customer_stats.agg(
        F.sum("_alike"),
        F.sum(currency_share * F.col("_squares")) / F.sum("_alike"),
        F.try_divide(
            F.sum(currency_share * (F.col("_squares") - F.pow("_sum", 2) / n)),
            F.sum(currency_share * (n - 1)),
        ),
    ).first()
    noise_variance = max(noise_variance or total_variance or 0, _MIN_VARIANCE)
    # Higher between-customer variance means less shrinkage toward the global baseline.
    prior_orders = noise_variance / max(
        (total_variance or 0) - noise_variance, _MIN_VARIANCE
    )

    other_orders = coalesce_zero(n - 1)
    offset = coalesce_zero("_trimmed") / (other_orders + prior_orders)
    global_share = F.col("_in_currency") / (total_orders or 1)
    p_currency = (
        coalesce_zero(F.col("_alike") - 1) + GLOBAL_PRIOR_ORDERS * global_share
    ) / (other_orders + GLOBAL_PRIOR_ORDERS)
    return join_lookup(
        enriched, customer_stats, ["customer_id", "currency_code"], "left"
    ).select(
        *orders.columns,
        "currency_code",
        F.exp(F.col("_level") + offset).alias("expected_amount"),
        (
            F.pow(residual - offset, 2)
            / (2 * noise_variance * (1 + 1 / (other_orders + prior_orders)))
        ).alias("amount_surprise"),
        (-F.log(p_currency)).alias("currency_surprise"),
    )
