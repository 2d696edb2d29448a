"""Approximate buyer counts using sketches, which avoid shuffling customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import currency_code_or_usd
from ordermill.operators.joins import find_frequent_values
from ordermill.operators.orders import filter_dated_orders, filter_invalid_orders
from ordermill.sources.raw import read_table
from ordermill.warehouse import open_warehouse

# A HyperLogLog sketch with 2**14 buckets takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per currency by month, by year and for ``all`` time."""
    day = F.col("order_day").cast("string")
    periods = F.array(F.substring(day, 1, 7), F.substring(day, 1, 4), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("currency_code", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"))
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per day and currency to ``daily_buyers``, and estimate buyers per period.

    Daily distinct counts are not additive, but sketches can be merged, so any period can be
    estimated later without rescanning the orders. A missing currency defaults to USD.
    """
    orders = filter_invalid_orders(read_table(spark, source, "raw_orders")).filter(
        F.isnotnull("customer_id")
    )
    sketches = (
        filter_dated_orders(orders)
        .groupBy("order_day", currency_code_or_usd().alias("currency_code"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    return estimate_buyers_per_period(
        open_warehouse(spark, target).publish("daily_buyers", sketches)
    )


def approx_heavy_customers(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters with at least ``share`` of all orders, such as counter-sale accounts and placeholder ids.

    There are no false negatives, and no account with less than half that share is returned. Orders
    without a customer id are excluded.
    """
    heavy_hitters = find_frequent_values(
        read_table(spark, source, "raw_orders"), F.col("customer_id"), 0.75 * share
    )
    return heavy_hitters.toDF("customer_id", "approx_orders", "total_orders")
