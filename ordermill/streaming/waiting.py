"""Streams that buffer order messages for up to 24 hours to join them with a message from another feed.

Spark's built-in stream-stream join is unsuitable here. It drops rows behind the watermark, never
emits orders that are still pending when the input ends, and keeps all pending orders for a hot key
in one task. Pending orders and the earliest arrival per join key are stored in tables instead.

A message may be delivered any time after it was received, so the feed alone cannot show that an
order's join window has closed. Orders are resolved only when the caller declares how complete the
other feed is:

* ``input_ends``: the entire feed has been delivered. This is the default for a single run.
* ``complete_until``: a completeness watermark. Every message received up to this time has been
  delivered. A naive datetime is treated as UTC.
* ``completeness_file``: a file in which the producer maintains that watermark in ISO format. A
  continuous stream rereads it after every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import MICROS_PER_HOUR
from ordermill.functions.money import to_usd
from ordermill.functions.text import USD
from ordermill.operators.changes import select_upserts
from ordermill.operators.joins import join_lookup
from ordermill.operators.orders import filter_invalid_orders
from ordermill.operators.rates import (
    RATE_KEY,
    add_rate_key_to_orders,
    filter_usable_rates,
)
from ordermill.operators.tables import union_tables
from ordermill.sources import files
from ordermill.sources.feeds import read_feed
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize
from ordermill.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_messages,
    run_stream,
)
from ordermill.warehouse import Load, Warehouse, open_warehouse

MAX_WAIT_MICROS = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class _InputCompleteness:
    input_ends: bool
    until: datetime | None
    file: str | None

    def micros(self, spark: SparkSession) -> Column:
        """Return the current completeness watermark in epoch microseconds, or null if there is none."""
        watermarks = [self.until] if self.until else []
        if self.file and files.exists(spark, self.file):
            watermarks.append(
                datetime.fromisoformat(files.read_text(spark, self.file).strip())
            )
        latest = max(
            (ts.replace(tzinfo=ts.tzinfo or timezone.utc) for ts in watermarks),
            default=None,
        )
        return F.unix_micros(F.lit(latest).cast("timestamp"))

    @property
    def is_final(self) -> bool:
        """Whether the entire feed has been delivered. An explicit watermark or file overrides ``input_ends``."""
        return self.input_ends and not self.until and not self.file


@dataclass(frozen=True)
class _PendingOrderBuffer:
    """Buffers order messages until it is known whether a message with the same join ``key`` arrived in time.

    ``must_wait`` filters a batch to the orders with no match in the extract. ``outcome`` takes the
    resolved orders, each with its matching ``arrival`` or null, and returns the rows to append to ``table``.
    """

    warehouse: Warehouse
    table: str
    key: Sequence[str]
    must_wait: Callable[[DataFrame], DataFrame]
    outcome: Callable[[DataFrame], DataFrame]

    @property
    def waiting(self) -> str:
        return f"{self.table}_waiting"

    @property
    def arrivals(self) -> str:
        return f"{self.table}_arrivals"

    def run(
        self,
        orders: DataFrame,
        arrivals: DataFrame,
        options: StreamOptions,
        completeness: _InputCompleteness,
    ) -> DataFrame:
        """Process both streams and return the output table. Unresolved orders stay buffered for the next run.

        A watermark takes effect only after all files that existed when it was declared have been read.
        """
        if options.interval and options.files_per_batch:
            raise ValueError(
                "A continuous stream decides after every batch, so each batch must take all new files"
            )
        feeds = {"order": deduplicate_messages(orders), "arrival": arrivals}

        def buffer_batch(txn: Load, batch: DataFrame) -> None:
            self._admit(
                txn,
                *(
                    batch.filter(F.col("feed") == name).select(df.columns)
                    for name, df in feeds.items()
                ),
            )

        spark = self.warehouse.spark
        # The first batch of a continuous stream may be a replay, so the current watermark cannot be applied to it.
        watermark = F.lit(None) if options.interval else completeness.micros(spark)

        def resolve_pending(flush_all: bool = False) -> None:
            nonlocal watermark
            self._decide(
                self.warehouse.begin(),
                orders,
                arrivals,
                None if flush_all else watermark,
            )
            watermark = completeness.micros(spark)

        callback = resolve_pending if options.interval else None
        run_stream(
            union_tables(feeds, "feed"),
            self.warehouse,
            self.table,
            buffer_batch,
            options,
            after_batch=callback,
        )
        if not options.interval:
            resolve_pending(flush_all=completeness.is_final)
        return self.warehouse.read(self.table)

    def _admit(self, txn: Load, orders: DataFrame, arrivals: DataFrame) -> None:
        txn.append(self.waiting, self.must_wait(orders))
        existing_arrivals = txn.before.read(
            self.arrivals, keys=arrivals.select(*self.key), like=arrivals.schema
        )
        earliest_first = [F.col("received_at"), F.col("message_id")]
        first_arrivals = select_upserts(
            existing_arrivals, txn.as_next_batch(arrivals), self.key, earliest_first
        )
        txn.upsert(self.arrivals, first_arrivals, self.key)

    def _decide(
        self,
        txn: Load,
        orders: DataFrame,
        arrivals: DataFrame,
        complete_until: Column | None,
    ) -> None:
        pending_orders = txn.before.read(self.waiting, like=orders.schema)
        first_arrivals = txn.before.read(self.arrivals, like=arrivals.schema)
        first_arrivals = first_arrivals.select(
            *self.key, F.struct(*arrivals.columns).alias("arrival")
        )
        arrived_at = F.unix_micros("arrival.received_at")
        deadline = F.unix_micros("received_at") + MAX_WAIT_MICROS
        joined = join_lookup(
            pending_orders,
            first_arrivals,
            self.key,
            "left",
            where=arrived_at <= deadline,
        )

        is_resolved = F.lit(True)
        if complete_until is not None:
            is_resolved = (
                F.coalesce(arrived_at, deadline) <= complete_until
            ).eqNullSafe(True)
        txn.append(self.table, self.outcome(joined.filter(is_resolved)))
        txn.replace(self.waiting, joined.filter(~is_resolved).drop("arrival"))
        txn.commit()


def stream_orders_await_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    input_ends: bool = True,
    complete_until: datetime | None = None,
    completeness_file: str | None = None,
) -> DataFrame:
    """Join non-USD orders that have no rate in the extract to the rate feed, and append them to ``late_rate_orders``.

    Each order is converted with the first usable rate received no later than 24 hours after it. Without
    one, the amount is treated as USD. Each message is written once. For scheduled or continuous runs, provide
    a completeness watermark for the rate feed; orders that a later delivery could still affect stay pending.
    """
    feed = add_rate_key_to_orders(
        filter_invalid_orders(
            read_feed(spark, source, "order_feed", options.files_per_batch)
        )
    )
    orders = feed.filter(F.col("currency_code") != USD)
    orders = orders.select(
        "message_id", "received_at", "order_id", "total_amount", *RATE_KEY
    )
    rates = filter_usable_rates(
        read_feed(spark, source, "rate_feed", options.files_per_batch)
    )
    rates = rates.select("message_id", "received_at", "rate_to_usd", *RATE_KEY)
    known_keys = materialize(
        filter_usable_rates(read_table(spark, source, "exchange_rates"))
        .select(RATE_KEY)
        .distinct()
    )

    def get_unmatched(batch: DataFrame) -> DataFrame:
        return join_lookup(batch, known_keys, RATE_KEY, "left_anti")

    def apply_rates(resolved_orders: DataFrame) -> DataFrame:
        return resolved_orders.select(
            "message_id",
            "order_id",
            "currency_code",
            "total_amount",
            F.col("arrival.message_id").alias("rate_message_id"),
            F.col("arrival.rate_to_usd").alias("rate_used"),
            to_usd("total_amount", "arrival.rate_to_usd").alias("usd_amount"),
        )

    buffer = _PendingOrderBuffer(
        open_warehouse(spark, target),
        "late_rate_orders",
        RATE_KEY,
        get_unmatched,
        apply_rates,
    )
    return buffer.run(
        orders,
        rates,
        options,
        _InputCompleteness(input_ends, complete_until, completeness_file),
    )


def stream_orphan_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    input_ends: bool = True,
    complete_until: datetime | None = None,
    completeness_file: str | None = None,
) -> DataFrame:
    """Append to ``orphan_alerts`` each order message whose customer is still unknown 24 hours after it was received.

    An order without a customer id always raises an alert. Alerts are not retracted if the customer arrives later.
    For scheduled or continuous runs, provide a completeness watermark for the customer feed; orders that a later
    delivery could still affect stay pending.
    """
    join_key = ["customer_id"]
    orders = read_feed(spark, source, "order_feed", options.files_per_batch)
    orders = orders.select("message_id", "order_id", "customer_id", "received_at")
    customers = read_feed(spark, source, "customer_feed", options.files_per_batch)
    customers = customers.select("message_id", "received_at", *join_key)
    known_keys = materialize(
        read_table(spark, source, "raw_customers").select(join_key).distinct()
    )

    def get_unmatched(batch: DataFrame) -> DataFrame:
        return join_lookup(batch, known_keys, join_key, "left_anti")

    def build_alerts(resolved_orders: DataFrame) -> DataFrame:
        return resolved_orders.filter(F.isnull("arrival")).drop("arrival")

    buffer = _PendingOrderBuffer(
        open_warehouse(spark, target),
        "orphan_alerts",
        join_key,
        get_unmatched,
        build_alerts,
    )
    return buffer.run(
        orders,
        customers,
        options,
        _InputCompleteness(input_ends, complete_until, completeness_file),
    )
