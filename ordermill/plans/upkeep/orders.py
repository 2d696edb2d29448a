"""Incrementally merge the order feed into the order facts, and backfill monthly partitions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_year_month
from ordermill.functions.money import round_to_cents, exact_sum
from ordermill.operators.orders import clean_orders
from ordermill.operators.rates import upsert_rates, get_latest_feed_rates
from ordermill.plans.cleaned import FCT_ORDERS, load_missing_tables
from ordermill.plans.upkeep.merging import (
    DAYS_PER_PASS,
    apply_pending_days,
    merge_orders,
)
from ordermill.plans.upkeep.restatement import get_effective_rates
from ordermill.sources.raw import read_table
from ordermill.warehouse import Load, open_warehouse

FACTS_BY_MONTH = "fct_orders_by_month"
UNDATED = "undated"


def merge_order_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Merge each day's new and changed orders into ``fct_orders``, and return the facts.

    An order's latest version replaces all its rows, or deletes them if its amount is invalid.
    Late-arriving older versions and messages without an order id are ignored. If the table is missing
    from the target, it is first loaded from the extract. Days already applied are skipped.
    """

    def apply_messages(load: Load, messages: DataFrame) -> None:
        merge_orders(
            load, FCT_ORDERS, messages, get_effective_rates(load.before, source)
        )

    warehouse = open_warehouse(spark, target)
    feed = read_table(spark, source, "order_feed")
    load_missing_tables(warehouse, source, FCT_ORDERS)
    snapshot = apply_pending_days(
        warehouse, {FCT_ORDERS: feed}, apply_messages, through, days_per_pass
    )
    return snapshot.read(FCT_ORDERS, like="message_id bigint").drop("changed_at")


def _with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "order_month", F.coalesce(parse_year_month("order_date"), F.lit(UNDATED))
    )


def _filter_orders_by_month(orders: DataFrame, months: Sequence[str]) -> DataFrame:
    if UNDATED not in months:
        # A range filter on the raw date string is pushed down, so the scan can skip files from other months.
        orders = orders.filter(
            F.col("order_date").between(f"{min(months)}-01", f"{max(months)}-31")
        )
    return orders.filter(F.col("order_month").isin(*months))


def backfill_order_months(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[str] = ("2024-11", "2024-12"),
) -> DataFrame:
    """Backfill the given months of ``fct_orders_by_month``, applying the rate feed's corrections.

    The table has one partition per ``yyyy-MM`` and one for ``undated`` orders. If it is missing from the
    target, all months are first loaded from the extract. Other partitions are not rewritten, so closed months
    keep their figures. Returns the row count and USD total of each stored month.
    """
    if not months or not all(
        re.fullmatch(rf"[0-9]{{4}}-(0[1-9]|1[0-2])|{UNDATED}", month)
        for month in months
    ):
        raise ValueError(
            f"Months to reload must be yyyy-MM or {UNDATED}, not {months!r}"
        )
    warehouse = open_warehouse(spark, target)
    orders = _with_order_month(read_table(spark, source, "raw_orders"))
    rates = read_table(spark, source, "exchange_rates")
    corrected_rates = upsert_rates(
        rates, get_latest_feed_rates(read_table(spark, source, "rate_feed"))
    )

    load = warehouse.begin()
    if FACTS_BY_MONTH not in load.before:
        load.replace_partitions(
            FACTS_BY_MONTH, clean_orders(orders, rates), "order_month"
        )
        load.commit()
    load.replace_partitions(
        FACTS_BY_MONTH,
        clean_orders(_filter_orders_by_month(orders, months), corrected_rates),
        "order_month",
        months,
    )
    return (
        load.commit()
        .read(FACTS_BY_MONTH)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("num_rows"),
            round_to_cents(exact_sum("usd_amount")).alias("usd_total"),
        )
        .withColumn("reloaded", F.col("order_month").isin(*months))
    )
