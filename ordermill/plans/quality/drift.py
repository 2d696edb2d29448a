"""Drift detection for daily order batches, using the full extract as the baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_day
from ordermill.functions.money import is_positive, coalesce_zero, safe_divide
from ordermill.functions.text import currency_code
from ordermill.operators.joins import join_one_to_one
from ordermill.operators.ranking import compute_value_positions
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import Workspace, materialize
from ordermill.warehouse import open_warehouse

ORDER_DRIFT = "order_drift"
# Coefficient for the two-sample Kolmogorov-Smirnov (KS) test at a significance level of 0.001.
CRITICAL_VALUE = 1.95


def _select_valid_amounts(orders: DataFrame, *extra_columns: Column | str) -> DataFrame:
    valid_orders = orders.filter(
        is_positive("total_amount") & (F.col("total_amount") < math.inf)
    )
    return valid_orders.select(
        currency_code().alias("currency_code"), "total_amount", *extra_columns
    )


def _compute_baseline_positions(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Rank each batch amount, and each currency's minimum amount, against the baseline distribution."""
    amounts = baseline.withColumn("weight", F.lit(1)).union(
        batches.select(*baseline.columns, F.lit(0))
    )
    is_batch_amount = (F.min("weight") == 0).alias("is_asked")
    positions = compute_value_positions(
        amounts, "total_amount", ["currency_code"], [is_batch_amount], weight="weight"
    )
    required_positions = positions.filter(F.col("is_asked") | (F.col("below") == 0))
    return materialize(
        required_positions.select(
            *baseline.columns, F.struct("below", "ties", "total").alias("baseline")
        )
    )


def _compute_ks_distances(
    batches: DataFrame, baseline_positions: DataFrame
) -> DataFrame:
    """Compute ``batch_rows`` and the KS statistic ``amount_distance`` for each day and currency with rows.

    The largest difference between the empirical CDFs occurs at or just below a batch amount. Only those
    points are compared, so the baseline is ranked once for all days.
    """
    batch_positions = compute_value_positions(
        batches, "total_amount", ["batch_day", "currency_code"]
    )
    joined = join_one_to_one(
        batch_positions, baseline_positions, ["currency_code", "total_amount"]
    )

    def compute_cdf_diff(batch_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            safe_divide(batch_count, "total")
            - safe_divide(baseline_count, "baseline.total")
        )

    batch_below = F.col("below")
    baseline_below = F.col("baseline.below")
    max_cdf_diff = F.greatest(
        compute_cdf_diff(batch_below, baseline_below),
        compute_cdf_diff(
            batch_below + F.col("ties"), baseline_below + F.col("baseline.ties")
        ),
    )
    return joined.groupBy("batch_day", "currency_code").agg(
        F.max("total").alias("batch_rows"), F.max(max_cdf_diff).alias("amount_distance")
    )


def order_drift(
    orders: DataFrame, messages: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compute the :func:`detect_order_drift` metrics for the given baseline orders and feed messages."""
    batches = materialize(
        _select_valid_amounts(
            messages, utc_day("received_at").alias("batch_day"), "message_id"
        ).distinct()
    )
    baseline_positions = _compute_baseline_positions(
        _select_valid_amounts(orders), batches
    )
    ks_distances = materialize(_compute_ks_distances(batches, baseline_positions))
    baseline_counts = baseline_positions.groupBy("currency_code").agg(
        F.max("baseline.total").alias("baseline_rows")
    )
    baseline_counts = materialize(baseline_counts.filter(F.col("baseline_rows") > 0))

    # The row count map has one entry per day, so its size is bounded by the date range.
    daily_counts = ks_distances.groupBy("batch_day").agg(
        F.sum("batch_rows").alias("rows")
    )
    row_count_by_day = daily_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("batch_day", "rows")))
    ).scalar()
    daily_baseline = baseline_counts.withColumn("days", F.map_keys(row_count_by_day))
    daily_baseline = daily_baseline.select(
        *baseline_counts.columns, F.explode("days").alias("batch_day")
    )
    count_exprs = (
        coalesce_zero(F.max(name)).alias(name)
        for name in ("baseline_rows", "batch_rows")
    )
    drift_metrics = (
        ks_distances.unionByName(daily_baseline, allowMissingColumns=True)
        .groupBy("batch_day", "currency_code")
        .agg(*count_exprs, F.max("amount_distance").alias("amount_distance"))
    )
    threshold = critical_value * F.sqrt(
        safe_divide(F.lit(1), "baseline_rows") + safe_divide(F.lit(1), "batch_rows")
    )
    return drift_metrics.select(
        "batch_day",
        "currency_code",
        "baseline_rows",
        "batch_rows",
        safe_divide(
            "baseline_rows", baseline_counts.agg(F.sum("baseline_rows")).scalar()
        ).alias("baseline_share"),
        safe_divide("batch_rows", row_count_by_day[F.col("batch_day")]).alias(
            "batch_share"
        ),
        "amount_distance",
        (
            (F.col("baseline_rows") == 0)
            | (F.col("amount_distance") > threshold).eqNullSafe(True)
        ).alias("drifted"),
    )


def detect_order_drift(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    critical_value: float = CRITICAL_VALUE,
) -> DataFrame:
    """Flag days with a new currency or a shifted amount distribution, and publish the result as ``order_drift``.

    Each UTC day of the feed is compared with the extract, for every currency code present in either; missing
    currencies are grouped under null. Only finite, positive amounts are used, and messages are deduplicated.
    ``amount_distance`` is the exact Kolmogorov-Smirnov statistic, or null if either sample is empty. A currency
    has ``drifted`` if the extract lacks it, or the distance exceeds ``critical_value * sqrt(1/n + 1/m)``.
    """
    orders = read_table(spark, source, "raw_orders")
    feed = read_table(spark, source, "order_feed")
    warehouse = open_warehouse(spark, target)
    with Workspace():
        return warehouse.publish(ORDER_DRIFT, order_drift(orders, feed, critical_value))
