"""Jobs that deduplicate and forward-fill exchange rates, and reprice orders with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import FIRST_DAY, LAST_DAY, intended_date, real_date
from ordermill.functions.money import (
    round_to_cents,
    exact_sum,
    coalesce_zero,
    total_to_usd,
)
from ordermill.functions.text import currency_code
from ordermill.operators.lifetime_value import customer_totals
from ordermill.operators.orders import filter_invalid_orders
from ordermill.operators.ranking import with_ranks
from ordermill.operators.rates import convert_at_last_known_rate, rate_calendar
from ordermill.plans.cleaned import read_facts
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize
from ordermill.warehouse import open_warehouse


def daily_rate_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Overwrite ``rate_calendar`` with one rate per currency and day, forward-filling the last valid quote.

    A valid quote has a finite, positive rate and a valid date. If a day has several, the lowest is used.
    ``age_days`` indicates how stale a rate is. A currency has no rows before its first quote.
    """
    calendar = rate_calendar(read_table(spark, source, "exchange_rates"), first, last)
    return open_warehouse(spark, target).publish("rate_calendar", calendar)


def convert_orders_last_known_rate(spark: SparkSession, source: str) -> DataFrame:
    """Convert each valid order to USD at the latest valid quote on or before its order date.

    The fact table converts an order at 1:1 when its date has no rate, and duplicates the order when
    its date has two. This as-of lookup avoids both problems.
    """
    orders = filter_invalid_orders(read_table(spark, source, "raw_orders"))
    return convert_at_last_known_rate(
        orders, read_table(spark, source, "exchange_rates")
    )


def recover_order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return valid orders whose date is malformed but parseable, with the recovered date and USD amount.

    In the fact table these orders match no rate and are treated as USD, and date-based reports
    exclude them. Here ``usd_amount`` uses the last known rate as of ``recovered_date``.
    """
    orders = filter_invalid_orders(read_table(spark, source, "raw_orders")).filter(
        real_date("order_date").isNull()
    )
    recovered = orders.withColumn("recovered_date", intended_date("order_date")).dropna(
        subset="recovered_date"
    )
    rates = read_table(spark, source, "exchange_rates")
    return convert_at_last_known_rate(recovered, rates, day=F.col("recovered_date"))


def clv_rate_gap_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare each customer's reported lifetime value and rank with those computed at the last known rates.

    Tied values get the same rank.
    """
    customer_values = (
        read_table(spark, source, "raw_customers").select("customer_id").distinct()
    )
    facts_by_metric = {
        "reported_usd": read_facts(spark, source),
        "repriced_usd": convert_orders_last_known_rate(spark, source),
    }
    for metric, facts in facts_by_metric.items():
        totals = customer_totals(facts).select(
            "customer_id", F.round("usd", 2).alias(metric)
        )
        customer_values = customer_values.join(
            totals, "customer_id", "left"
        ).withColumn(metric, coalesce_zero(metric))
    customer_values = customer_values.withColumn(
        "difference_usd", F.col("reported_usd") - F.col("repriced_usd")
    )
    customer_values = materialize(
        customer_values.withColumns(
            {
                metric: round_to_cents(metric)
                for metric in (*facts_by_metric, "difference_usd")
            }
        )
    )
    return with_ranks(
        customer_values, reported_rank="reported_usd", repriced_rank="repriced_usd"
    )


def constant_currency_revenue(
    spark: SparkSession, source: str, base_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Convert monthly foreign-currency revenue at both the last known rates and the rates as of ``base_day``.

    ``constant_usd`` shows underlying growth, and ``rate_effect_usd`` the effect of rate changes. Both are
    null for a currency with no quote on or before ``base_day``.
    """
    monthly_revenue = (
        convert_orders_last_known_rate(spark, source)
        .filter(F.isnotnull("rate_used"))
        .groupBy(
            F.substring("order_date", 1, 7).alias("order_month"),
            currency_code().alias("currency_code"),
        )
        .agg(
            exact_sum("total_amount").alias("local_amount"),
            exact_sum("usd_amount").alias("actual_usd"),
        )
    )
    base_rates = rate_calendar(
        read_table(spark, source, "exchange_rates"), base_day, base_day
    )
    converted_revenue = (
        monthly_revenue.join(base_rates, "currency_code", "left")
        .withColumn("constant_usd", total_to_usd("local_amount", "rate_to_usd"))
        .withColumn("rate_effect_usd", F.col("actual_usd") - F.col("constant_usd"))
    )
    amount_columns = ("local_amount", "actual_usd", "constant_usd", "rate_effect_usd")
    return converted_revenue.select(
        "order_month",
        "currency_code",
        *(F.col(name).cast("double") for name in amount_columns),
    )
