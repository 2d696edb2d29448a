"""Jobs that clean the raw orders, either end to end or one step at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import orders
from ordermill.operators.tables import count_rows
from ordermill.plans.cleaned import FCT_ORDERS
from ordermill.sources.raw import read_table
from ordermill.warehouse import open_warehouse

log = logging.getLogger(__name__)


def clean_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``fct_orders`` with the orders that have a positive amount, adding ``usd_amount``.

    Conversion requires a rate for the exact order date; orders with no rate or no currency are treated
    as USD. All statuses, duplicates and orders from unknown customers are retained. Extra columns
    pass through unchanged. An infinite amount fails the job.
    """
    raw_orders = read_table(spark, source, "raw_orders")
    facts = orders.clean_orders(raw_orders, read_table(spark, source, "exchange_rates"))
    published = open_warehouse(spark, target).publish(FCT_ORDERS, facts)
    log.info(
        "Cleaned orders: %(raw)d rows in, %(clean)d rows out",
        count_rows({"raw": raw_orders, "clean": published}),
    )
    return published


def filter_invalid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw orders that count as sales (positive amount), in their original currency."""
    return orders.filter_invalid_orders(read_table(spark, source, "raw_orders"))


def convert_orders_to_usd(spark: SparkSession, source: str) -> DataFrame:
    """Convert all orders to USD, including invalid ones, and report the conversion outcome.

    ``outcome`` is ``no_currency``, ``usd``, ``no_rate`` or ``converted``; only converted rows have a ``rate_used``.
    """
    raw_orders = read_table(spark, source, "raw_orders")
    return orders.explain_conversion(
        raw_orders, read_table(spark, source, "exchange_rates")
    )


def quarantine_invalid_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the raw orders into ``valid_orders`` and ``quarantined_orders``, and return the latter.

    Cleaning silently drops orders with a missing, zero or negative amount. The quarantine table
    keeps them, with the ``reason``, for the owner of the source system. A rerun overwrites both tables.
    """
    raw_orders = read_table(spark, source, "raw_orders")
    tables = {
        "valid_orders": orders.filter_invalid_orders(raw_orders),
        "quarantined_orders": orders.find_invalid_orders(raw_orders),
    }
    return open_warehouse(spark, target).publish_all(tables)["quarantined_orders"]
