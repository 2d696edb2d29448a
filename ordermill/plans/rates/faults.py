"""Exchange rate quality checks, each reporting the number of valid orders affected."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import FIRST_DAY, LAST_DAY, real_date
from ordermill.functions.money import exact_sum, is_number, coalesce_zero
from ordermill.functions.text import USD
from ordermill.operators.orders import filter_invalid_orders
from ordermill.operators.rates import (
    RATE_KEY,
    day_before_next_quote,
    add_rate_key_to_orders,
    add_rate_key_to_rates,
    quotes,
)
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize

# Number of preceding quotes in the rolling median used for spike detection.
BASELINE_QUOTES = 7


def _aggregate_orders_by_rate_key(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate valid orders into ``num_orders`` and an exact ``local_amount`` per ``RATE_KEY``."""
    orders = add_rate_key_to_orders(
        filter_invalid_orders(read_table(spark, source, "raw_orders"))
    )
    return orders.groupBy(RATE_KEY).agg(
        F.count("*").alias("num_orders"),
        exact_sum("total_amount").alias("local_amount"),
    )


def rate_gaps(
    spark: SparkSession, source: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Find date ranges in which a currency used by orders has no valid quote, with order totals for each.

    The fact table converts these orders to USD at 1:1. A currency that is never quoted has a single gap
    spanning the whole period.
    """
    order_totals = _aggregate_orders_by_rate_key(spark, source).filter(
        F.col("currency_code") != USD
    )
    order_totals = materialize(order_totals.withColumn("day", real_date("rate_date")))
    currencies = order_totals.select("currency_code").distinct()
    period_quotes = quotes(read_table(spark, source, "exchange_rates")).filter(
        F.col("quote_date").between(first, last)
    )
    # Add a sentinel quote per currency on the day before the period, so that every gap follows a quote.
    sentinel_quotes = currencies.withColumn(
        "quote_date", F.lit(first - timedelta(days=1))
    )
    gaps = (
        sentinel_quotes.union(
            period_quotes.join(currencies, "currency_code", "left_semi").select(
                sentinel_quotes.columns
            )
        )
        .select(
            "currency_code",
            F.date_add("quote_date", 1).alias("gap_start"),
            F.least(day_before_next_quote(), F.lit(last)).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
    )
    return (
        gaps.withColumn("day", F.explode(F.sequence("gap_start", "gap_end")))
        .join(order_totals, ["currency_code", "day"], "left")
        .groupBy(gaps.columns)
        .agg(
            F.count("*").cast("int").alias("num_days"),
            coalesce_zero(F.sum("num_orders")).alias("num_orders"),
            coalesce_zero(F.sum("local_amount")).cast("double").alias("local_amount"),
        )
    )


def rate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate quotes per currency and date, and the ``surplus_rows`` their join fan-out adds to the fact table."""
    rate = F.when(is_number("rate_to_usd"), F.col("rate_to_usd"))
    conflicts = (
        add_rate_key_to_rates(read_table(spark, source, "exchange_rates"))
        .groupBy(RATE_KEY)
        .agg(
            F.count("*").alias("num_rates"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
        )
        .filter(F.col("num_rates") > 1)
    )
    return conflicts.join(
        _aggregate_orders_by_rate_key(spark, source), RATE_KEY, "left"
    ).select(
        *conflicts.columns,
        coalesce_zero("num_orders").alias("num_orders"),
        (coalesce_zero("num_orders") * (F.col("num_rates") - 1)).alias("surplus_rows"),
    )


def rate_spikes(spark: SparkSession, source: str, factor: float = 2.0) -> DataFrame:
    """Find quotes that deviate from the median of the previous seven by more than a factor of ``factor``.

    A spike is usually a misplaced decimal point, and misprices every order in that currency on that day.
    """
    trailing_window = (
        Window.partitionBy("currency_code")
        .orderBy("quote_date")
        .rowsBetween(-BASELINE_QUOTES, -1)
    )
    rate = F.col("rate_to_usd")
    baseline = F.col("baseline_rate")
    spikes = (
        quotes(read_table(spark, source, "exchange_rates"))
        .withColumn("before", F.sort_array(F.collect_list(rate).over(trailing_window)))
        .filter(F.size("before") == BASELINE_QUOTES)
        .withColumn("baseline_rate", F.get("before", BASELINE_QUOTES // 2))
        .filter((rate > baseline * factor) | (rate < baseline / factor))
        .withColumn("rate_date", F.col("quote_date").cast("string"))
    )
    return spikes.join(
        _aggregate_orders_by_rate_key(spark, source), RATE_KEY, "left"
    ).select(
        "currency_code",
        "quote_date",
        rate,
        baseline,
        coalesce_zero("num_orders").alias("num_orders"),
    )
