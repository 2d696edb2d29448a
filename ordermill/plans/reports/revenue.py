"""Revenue and buyer metrics over time, for dashboards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import FIRST_DAY, LAST_DAY, parse_year_month
from ordermill.functions.money import round_to_cents, exact_sum, coalesce_zero
from ordermill.functions.text import currency_code, status_code
from ordermill.operators.cubes import cube_with_distinct_count
from ordermill.operators.orders import filter_dated_orders
from ordermill.operators.ranking import cumulative_window
from ordermill.plans.cleaned import read_facts
from ordermill.sources.literals import create_calendar
from ordermill.warehouse import open_warehouse

ACTIVE_WINDOW_DAYS = 28


def revenue_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``revenue_summary`` with a cube of orders, buyers and revenue by month, currency and status.

    The ``by_`` flags distinguish subtotals from groups with a null value. Distinct buyer counts are exact.
    """
    dimensions = {
        "order_month": parse_year_month("order_date"),
        "currency_code": currency_code(),
        "status": status_code(),
    }
    customer_aggregates = (
        read_facts(spark, source)
        .withColumns(dimensions)
        .groupBy("customer_id", *dimensions)
        .agg(F.count("*").alias("num_orders"), exact_sum("usd_amount").alias("usd"))
    )
    summary = cube_with_distinct_count(
        customer_aggregates, "customer_id", tuple(dimensions)
    ).select(
        F.col("by_order_month").alias("by_month"),
        F.col("by_currency_code").alias("by_currency"),
        "by_status",
        *dimensions,
        "num_orders",
        F.col("members").alias("num_customers"),
        round_to_cents("usd").alias("revenue_usd"),
    )
    return open_warehouse(spark, target).publish("revenue_summary", summary)


def rolling_daily_revenue(
    spark: SparkSession, source: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return daily revenue, rolling 7-day and 28-day totals, and 28-day active customers.

    Active customers are counted exactly without exploding each order into 28 windows. A customer becomes
    active on a first order or one after a gap of more than 28 days, and inactive 28 days after their latest order.
    """
    day = F.col("order_day")
    lookback_start = first - timedelta(days=ACTIVE_WINDOW_DAYS - 1)
    customer_window = Window.partitionBy("customer_id").orderBy(day)

    def is_inactivity_gap(gap_days: Column) -> Column:
        return F.isnotnull("customer_id") & F.coalesce(
            gap_days > ACTIVE_WINDOW_DAYS, F.lit(True)
        )

    daily_totals = (
        filter_dated_orders(read_facts(spark, source), last)
        .filter(day >= lookback_start)
        .groupBy("customer_id", day)
        .agg(F.count("*").alias("orders"), exact_sum("usd_amount").alias("usd"))
        .withColumns(
            {
                "entering": is_inactivity_gap(
                    F.datediff(day, F.lag(day).over(customer_window))
                ).cast("int"),
                "leaving": is_inactivity_gap(
                    F.datediff(F.lead(day).over(customer_window), day)
                ).cast("int"),
            }
        )
        .groupBy(day)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("orders", "usd", "entering", "leaving")
            )
        )
    )
    date_window = Window.orderBy(day)

    def rolling_revenue(days: int) -> Column:
        return round_to_cents(
            coalesce_zero(F.sum("usd").over(date_window.rowsBetween(1 - days, 0)))
        )

    activations = coalesce_zero(F.sum("entering").over(cumulative_window(date_window)))
    expirations = coalesce_zero(
        F.sum("leaving").over(
            date_window.rowsBetween(Window.unboundedPreceding, -ACTIVE_WINDOW_DAYS)
        )
    )
    return (
        create_calendar(spark, lookback_start, last, "order_day")
        .join(daily_totals, "order_day", "left")
        .select(
            day,
            coalesce_zero("orders").alias("num_orders"),
            rolling_revenue(1).alias("revenue_usd"),
            rolling_revenue(7).alias("revenue_7d_usd"),
            rolling_revenue(ACTIVE_WINDOW_DAYS).alias("revenue_28d_usd"),
            (activations - expirations).alias("active_customers_28d"),
        )
        .filter(day >= first)
    )
