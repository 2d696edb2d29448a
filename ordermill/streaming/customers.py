"""Streaming upserts into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.customers import ATTRIBUTES
from ordermill.operators.joins import join_one_to_one
from ordermill.plans.cleaned import DIM_CUSTOMERS, load_missing_tables
from ordermill.plans.upkeep.merging import add_to_totals, merge_customers
from ordermill.sources.feeds import read_feed
from ordermill.sources.raw import read_table
from ordermill.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_messages,
    run_stream,
)
from ordermill.warehouse import Load, open_warehouse

MESSAGE_COUNTS = "customer_message_counts"


def stream_customer_dimension(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert customer messages into ``dim_customers`` as they arrive, and return the customers seen in the feed.

    The merge result does not depend on arrival order, so late messages are never dropped.
    ``num_messages`` counts a customer's messages, and ``is_new`` flags customers missing from the extract.
    After a full refresh replaces the dimension, the stream reprocesses the feed from the beginning.
    """
    warehouse = open_warehouse(spark, target)
    key = ["customer_id"]
    messages = deduplicate_messages(
        read_feed(spark, source, "customer_feed", options.files_per_batch)
    )
    refresh_version = (
        load_missing_tables(warehouse, source, DIM_CUSTOMERS)
        .tables[DIM_CUSTOMERS]
        .replaced_in
    )

    def apply_batch(txn: Load, batch: DataFrame) -> None:
        merge_customers(txn, DIM_CUSTOMERS, txn.as_next_batch(batch))
        counts = batch.groupBy(key).agg(F.count("*").alias("num_messages"))
        if (
            MESSAGE_COUNTS in txn.before
            and txn.before.tables[MESSAGE_COUNTS].replaced_in > refresh_version
        ):
            add_to_totals(txn, MESSAGE_COUNTS, txn.as_next_batch(counts), key)
        else:
            txn.replace(MESSAGE_COUNTS, counts)

    snapshot = run_stream(
        messages, warehouse, f"{DIM_CUSTOMERS}-{refresh_version}", apply_batch, options
    )
    counts = snapshot.read(
        MESSAGE_COUNTS, like="customer_id bigint, num_messages bigint"
    )
    extract_ids = (
        read_table(spark, source, "raw_customers")
        .select(*key, F.lit(False).alias("is_new"))
        .distinct()
    )
    feed_customers = join_one_to_one(
        snapshot.read(DIM_CUSTOMERS).select(*key, *ATTRIBUTES), counts, key
    )
    return join_one_to_one(feed_customers, extract_ids, key, "left").fillna(
        {"is_new": True}
    )
