"""Streaming aggregations over the order feed. Late messages are still aggregated by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_hour
from ordermill.functions.money import exact_sum, safe_divide
from ordermill.functions.text import (
    currency_code_or_usd,
    is_null_or_spaces,
    status_code,
)
from ordermill.operators.orders import filter_invalid_orders, status_transitions
from ordermill.operators.quality import has_nonpositive_amount
from ordermill.plans.upkeep.merging import add_to_totals
from ordermill.sources.feeds import read_feed
from ordermill.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_messages,
    run_stream,
)
from ordermill.warehouse import Load, open_warehouse

HOURLY_QUALITY = "hourly_quality"
COMPLETED_REVENUE = "completed_revenue"
STATUS_HISTORY = "status_history"
STATUS_TRANSITIONS = "status_transitions"


def stream_hourly_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count deliveries, distinct messages and quality issues per UTC hour of ``changed_at`` in ``hourly_quality``.

    More deliveries than messages indicate duplicates. A message is late if it took over an hour to arrive.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    flags = {
        "num_messages": F.lit(True),
        "nonpositive_amounts": has_nonpositive_amount(),
        "missing_currency": is_null_or_spaces("currency"),
        "missing_date": is_null_or_spaces("order_date"),
        "late_messages": delay_micros > MICROS_PER_HOUR,
    }
    feed = read_feed(spark, source, "order_feed", options.files_per_batch)
    feed = feed.withColumns({"hour_start": utc_hour("changed_at"), **flags})
    deliveries = feed.select("hour_start", F.lit(True).alias("num_deliveries"))
    messages = deduplicate_messages(
        feed.select("message_id", "received_at", "hour_start", *flags)
    )
    hourly_counts = (
        deliveries.unionByName(
            messages.select("hour_start", *flags), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(*(F.count_if(flag).alias(flag) for flag in ("num_deliveries", *flags)))
    )

    def apply_batch(txn: Load, updated_counts: DataFrame) -> None:
        txn.upsert(HOURLY_QUALITY, txn.as_next_batch(updated_counts), ["hour_start"])

    warehouse = open_warehouse(spark, target)
    snapshot = run_stream(
        hourly_counts,
        warehouse,
        HOURLY_QUALITY,
        apply_batch,
        options,
        output_mode="update",
    )
    return snapshot.read(HOURLY_QUALITY, like=hourly_counts.schema)


def stream_completed_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Aggregate completed sales per currency into ``completed_revenue``, over 24-hour windows that slide hourly.

    Amounts are not converted, and a missing currency defaults to USD. Later refunds are not subtracted.
    """
    key = ["window_start", "currency_code"]
    feed = filter_invalid_orders(
        read_feed(spark, source, "order_feed", options.files_per_batch)
    )
    sales = feed.filter(status_code() == "completed").select(
        "message_id",
        "received_at",
        utc_hour("changed_at").alias("hour"),
        currency_code_or_usd().alias("currency_code"),
        "total_amount",
    )

    def apply_batch(txn: Load, batch: DataFrame) -> None:
        # Pre-aggregate by hour to avoid expanding every message into 24 windows.
        hourly = batch.groupBy("hour", "currency_code").agg(
            F.count("*").alias("num_messages"),
            exact_sum("total_amount").alias("local_amount"),
        )
        windows = hourly.select(
            F.window("hour", "24 hours", "1 hour").start.alias("window_start"),
            *hourly.columns[1:],
        )
        add_to_totals(txn, COMPLETED_REVENUE, txn.as_next_batch(windows), key)

    warehouse = open_warehouse(spark, target)
    snapshot = run_stream(
        deduplicate_messages(sales), warehouse, COMPLETED_REVENUE, apply_batch, options
    )
    schema = "window_start timestamp, currency_code string, num_messages bigint, local_amount decimal(38, 6)"
    return snapshot.read(COMPLETED_REVENUE, like=schema).withColumn(
        "local_amount", F.col("local_amount").cast("double")
    )


def stream_status_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count order status transitions in ``status_transitions``, and return each with its mean duration.

    A late message may fall between two previously consecutive ones. ``status_history`` therefore keeps
    every status, and each batch retracts and recomputes the transitions of the affected orders.
    """
    key = ["from_status", "to_status"]
    feed = read_feed(spark, source, "order_feed", options.files_per_batch)
    statuses = feed.select(
        "message_id",
        "received_at",
        "changed_at",
        "order_id",
        status_code().alias("status"),
    )
    statuses = deduplicate_messages(
        statuses.dropna(subset=["order_id", "status"])
    ).drop("received_at")

    def apply_batch(txn: Load, batch: DataFrame) -> None:
        batch = batch.withColumn("added_in", F.lit(txn.next_version))
        history = txn.before.read(
            STATUS_HISTORY, keys=batch.select("order_id"), like=batch.schema
        )
        updated_history = txn.upsert(
            STATUS_HISTORY, txn.as_next_batch(history.unionByName(batch)), ["order_id"]
        )
        old_transitions = status_transitions(
            updated_history.filter(~F.col("added_in").eqNullSafe(txn.next_version))
        )
        retractions = old_transitions.withColumns(
            {name: -F.col(name) for name in ("num_transitions", "micros")}
        )
        deltas = status_transitions(updated_history).unionByName(retractions)
        add_to_totals(txn, STATUS_TRANSITIONS, txn.as_next_batch(deltas), key)

    snapshot = run_stream(
        statuses,
        open_warehouse(spark, target),
        STATUS_TRANSITIONS,
        apply_batch,
        options,
    )
    schema = "from_status string, to_status string, num_transitions bigint, micros decimal(38, 0)"
    totals = snapshot.read(STATUS_TRANSITIONS, like=schema).filter(
        F.col("num_transitions") > 0
    )
    mean_seconds = safe_divide(F.col("micros") / MICROS_PER_SECOND, "num_transitions")
    return totals.select(*key, "num_transitions", mean_seconds.alias("mean_seconds"))
