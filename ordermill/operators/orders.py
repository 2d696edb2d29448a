"""Transform booked orders into facts with USD amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import to_month_index, real_date
from ordermill.functions.money import (
    exact_sum,
    finite,
    is_number,
    is_positive,
    coalesce_zero,
    to_usd,
)
from ordermill.functions.text import USD, currency_code
from ordermill.operators.joins import join_lookup, estimate_partition_count
from ordermill.operators.ranking import with_previous_value


def filter_invalid_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders with a positive amount. All others are source system errors."""
    return orders.filter(is_positive("total_amount"))


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that :func:`filter_invalid_orders` drops, with a ``reason`` column."""
    amount = F.col("total_amount")
    reason = (
        F.when(~is_number(amount), "missing_amount")
        .when(amount == 0, "zero_amount")
        .otherwise("negative_amount")
    )
    return orders.filter(~is_positive(amount)).withColumn("reason", reason)


def applicable_rate() -> Column:
    """Return a rate row's exchange rate, or null if it is missing or the currency is USD."""
    return F.when(
        (currency_code() != USD) & is_number("rate_to_usd"), F.col("rate_to_usd")
    )


def _add_usd_amount(orders: DataFrame, rates: DataFrame) -> DataFrame:
    lookup = rates.select(
        currency_code().alias("_om_code"),
        F.col("rate_date").alias("order_date"),
        applicable_rate().alias("_om_rate"),
    )
    joined = join_lookup(
        orders.withColumn("_om_code", currency_code()),
        lookup,
        ["_om_code", "order_date"],
        "left",
    )
    return joined.withColumn("usd_amount", to_usd(finite("total_amount"), "_om_rate"))


def convert_orders_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_amount`` using the rate that matches the order's currency code and exact date string.

    An order without a currency or a rate is treated as USD. Duplicate rates for a currency and
    date duplicate the order. All other columns pass through.
    """
    return _add_usd_amount(orders, rates).drop("_om_code", "_om_rate")


def explain_conversion(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert like :func:`convert_orders_to_usd`, adding ``rate_used`` and ``outcome`` to each row."""
    outcome = (
        F.when(F.isnull("_om_code"), "no_currency")
        .when(F.col("_om_code") == USD, "usd")
        .when(F.isnull("_om_rate"), "no_rate")
        .otherwise("converted")
    )
    explained = _add_usd_amount(orders, rates).withColumns(
        {"rate_used": F.col("_om_rate"), "outcome": outcome}
    )
    return explained.drop("_om_code", "_om_rate")


def clean_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the order facts: valid orders with their USD amount. Duplicates and unknown customers are kept."""
    return convert_orders_to_usd(filter_invalid_orders(orders), rates)


def filter_dated_orders(orders: DataFrame, through: date | None = None) -> DataFrame:
    """Keep the orders with a valid date, optionally no later than ``through``, and add that date as ``order_day``."""
    dated = orders.filter(real_date("order_date") <= (through or date.max))
    return dated.withColumn("order_day", F.col("order_date").try_cast("date"))


def _aggregate_by_customer_period(
    facts: DataFrame, through: date | None, period_name: str, period: Column
) -> DataFrame:
    keys = ["customer_id", period_name]
    num_partitions = estimate_partition_count(facts)
    # There are nearly as many groups as orders, so repartition before any partial aggregation.
    # Salt with the input partition id to spread a hot customer and period across tasks.
    subtotals = (
        filter_dated_orders(facts.filter(F.isnotnull("customer_id")), through)
        .select(
            "customer_id",
            period.alias(period_name),
            F.spark_partition_id().alias("part"),
            "usd_amount",
        )
        .repartition(num_partitions, *keys, "part")
        .groupBy(*keys, "part")
        .agg(F.count("*").alias("num_orders"), exact_sum("usd_amount").alias("usd"))
    )
    usd = F.sum("usd").cast(subtotals.schema["usd"].dataType)
    return (
        subtotals.repartition(num_partitions, "customer_id")
        .groupBy(*keys)
        .agg(
            coalesce_zero(F.sum("num_orders")).alias("num_orders"),
            coalesce_zero(usd).alias("usd"),
        )
    )


def customer_days(facts: DataFrame, through: date | None = None) -> DataFrame:
    """Compute ``num_orders`` and the exact ``usd`` per non-null ``customer_id`` and valid ``order_day``.

    Each customer has at most one row per day regardless of order volume, so the result is safe for
    per-customer windows. The facts are counted eagerly to determine the number of aggregation tasks.
    The result is partitioned by customer, so per-customer windows and aggregations need no further
    shuffle.
    """
    return _aggregate_by_customer_period(
        facts, through, "order_day", F.col("order_day")
    )


def customer_months(facts: DataFrame, through: date | None = None) -> DataFrame:
    """Aggregate like :func:`customer_days`, but per ``month`` index."""
    return _aggregate_by_customer_period(
        facts, through, "month", to_month_index("order_day")
    )


def status_transitions(messages: DataFrame) -> DataFrame:
    """Count ``status`` transitions between consecutive messages of an order, and sum the elapsed ``micros``."""
    pairs = with_previous_value(
        messages,
        "order_id",
        ["changed_at", "message_id"],
        F.struct("status", "changed_at"),
    )
    elapsed_micros = (
        F.unix_micros("changed_at") - F.unix_micros("previous.changed_at")
    ).cast("decimal(28, 0)")
    return (
        pairs.filter(F.col("previous.status") != F.col("status"))
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("num_transitions"), F.sum(elapsed_micros).alias("micros")
        )
    )
