"""Streams that load order messages into fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import round_to_cents
from ordermill.operators.lifetime_value import compute_total_deltas
from ordermill.operators.orders import convert_orders_to_usd, filter_invalid_orders
from ordermill.plans.upkeep.merging import add_to_totals, merge_orders
from ordermill.sources.feeds import read_feed
from ordermill.sources.raw import read_table
from ordermill.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_messages,
    run_stream,
)
from ordermill.warehouse import Load, open_warehouse

ORDER_LOG = "order_log"
LIVE_ORDERS = "live_orders"
LIVE_SPEND = "live_spend"


def stream_clean_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate valid order messages, convert them to USD, append them to ``order_log``, and return the log.

    Every valid version of an order is logged; versions are not merged.
    """
    feed = read_feed(spark, source, "order_feed", options.files_per_batch)
    messages = deduplicate_messages(filter_invalid_orders(feed)).drop("received_at")

    def apply_batch(txn: Load, batch: DataFrame) -> None:
        txn.append(
            ORDER_LOG,
            convert_orders_to_usd(batch, read_table(spark, source, "exchange_rates")),
        )

    snapshot = run_stream(
        messages,
        open_warehouse(spark, target),
        ORDER_LOG,
        apply_batch,
        options,
        reads_once=True,
    )
    return snapshot.read(
        ORDER_LOG, like=messages.withColumn("usd_amount", F.col("total_amount")).schema
    )


def stream_customer_spend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each customer's USD spend in ``live_spend``, using the latest version of each order in the feed.

    ``live_orders`` holds the current facts, so an update can retract the previous version's amount,
    even if the customer changed. A duplicate or older message never overwrites the stored version,
    so this stream needs no deduplication state.
    """

    def apply_batch(txn: Load, batch: DataFrame) -> None:
        rates = read_table(spark, source, "exchange_rates")
        changes = merge_orders(txn, LIVE_ORDERS, txn.as_next_batch(batch), rates)
        previous_orders = txn.before.read(
            LIVE_ORDERS, keys=changes.select("order_id"), like=changes.schema
        )
        add_to_totals(
            txn,
            LIVE_SPEND,
            compute_total_deltas(previous_orders, changes),
            ["customer_id"],
        )

    messages = read_feed(spark, source, "order_feed", options.files_per_batch).drop(
        "received_at", "status", "note"
    )
    snapshot = run_stream(
        messages, open_warehouse(spark, target), LIVE_SPEND, apply_batch, options
    )
    totals = snapshot.read(
        LIVE_SPEND, like="customer_id bigint, num_facts bigint, usd decimal(38, 6)"
    )
    return totals.filter(F.col("num_facts") > 0).select(
        "customer_id",
        F.col("num_facts").alias("num_orders"),
        round_to_cents("usd").alias("spend_usd"),
    )
