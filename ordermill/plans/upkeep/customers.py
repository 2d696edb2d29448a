"""Incremental updates to the customer dimension from the customer feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import round_to_cents, exact_sum
from ordermill.operators.changes import find_changed_rows
from ordermill.operators.customers import ATTRIBUTES
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS, load_missing_tables
from ordermill.plans.upkeep.merging import (
    DAYS_PER_PASS,
    apply_pending_days,
    merge_customers,
)
from ordermill.plans.upkeep.retention import get_last_erasure_version
from ordermill.sources.raw import read_table
from ordermill.warehouse import Load, Snapshot, Warehouse, open_warehouse

CUSTOMER_CHANGES = "customer_changes"

# High-water mark key for the last dimension version whose changes were published.
_COMPARED_THROUGH = f"{DIM_CUSTOMERS}/compared"


def _merge_days(
    warehouse: Warehouse,
    source: str,
    feed: DataFrame,
    through: date | None,
    days_per_pass: int,
) -> Snapshot:
    def apply_messages(txn: Load, messages: DataFrame) -> None:
        merge_customers(txn, DIM_CUSTOMERS, messages)

    load_missing_tables(warehouse, source, DIM_CUSTOMERS)
    return apply_pending_days(
        warehouse, {DIM_CUSTOMERS: feed}, apply_messages, through, days_per_pass
    )


def merge_customer_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Upsert each day's new and changed customers into ``dim_customers``, and return the dimension.

    If the table is missing from the target, it is first loaded from the extract. Days already applied are
    skipped. ``message_id`` identifies a row's source message, and is null for rows from the extract.
    """
    feed = read_table(spark, source, "customer_feed")
    snapshot = _merge_days(
        open_warehouse(spark, target), source, feed, through, days_per_pass
    )
    return snapshot.read(DIM_CUSTOMERS, like=feed.schema).select(
        "customer_id", *ATTRIBUTES, "message_id"
    )


def customer_dimension_diff(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Merge the customer feed and publish the inserted and updated customers as ``customer_changes``.

    Downstream replicas of the dimension apply this change set instead of reloading. Each change set
    starts where the previous one ended, or at the extract on the first run. If nothing new was merged,
    the previous change set is kept. Updates that leave all cleaned values unchanged are ignored.
    After an erasure, replicas must be reloaded and the next change set starts from the erasure version.
    """
    warehouse = open_warehouse(spark, target)
    feed = read_table(spark, source, "customer_feed")
    after = _merge_days(warehouse, source, feed, through, days_per_pass)
    dimension = after.tables[DIM_CUSTOMERS]
    if after.applied.get(_COMPARED_THROUGH) == dimension.changed_in:
        return after.read(CUSTOMER_CHANGES)

    before = warehouse.snapshot(
        max(
            after.applied.get(_COMPARED_THROUGH, dimension.replaced_in),
            get_last_erasure_version(after),
        )
    )
    old_df, new_df = (
        snapshot.read(DIM_CUSTOMERS, keys=feed.select("customer_id"))
        for snapshot in (before, after)
    )
    txn = warehouse.begin()
    changes = txn.replace(
        CUSTOMER_CHANGES, find_changed_rows(old_df, new_df, "customer_id", ATTRIBUTES)
    )
    txn.record(_COMPARED_THROUGH, dimension.changed_in)
    txn.commit()
    return changes


def resolve_orphan_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize orders whose customer is not in the extract, and flag customers that have since arrived in the feed.

    Orphan orders stay in ``fct_orders`` and are attributed to their customer once it arrives. The full result
    is written to ``orphan_customers``, and the ids to raise with the source's owner to ``missing_customers``.
    """
    warehouse = open_warehouse(spark, target)
    facts = load_missing_tables(warehouse, source, FCT_ORDERS).read(FCT_ORDERS)
    known_ids = (
        read_table(spark, source, "raw_customers").select("customer_id").distinct()
    )
    feed = read_table(spark, source, "customer_feed")
    arrivals = feed.groupBy("customer_id").agg(F.min("received_at").alias("arrived_at"))
    resolution = (
        F.when(F.isnull("customer_id"), "no_id")
        .when(F.isnull("arrived_at"), "missing")
        .otherwise("arrived")
    )
    orphans = (
        facts.groupBy("customer_id")
        .agg(
            F.count("*").alias("num_orders"),
            round_to_cents(exact_sum("usd_amount")).alias("usd_total"),
        )
        .join(known_ids, "customer_id", "left_anti")
        .join(arrivals, "customer_id", "left")
        .withColumn("resolution", resolution)
    )
    txn = warehouse.begin()
    orphans = txn.replace("orphan_customers", orphans)
    missing_customers = orphans.filter(F.col("resolution") == "missing")
    txn.replace(
        "missing_customers",
        missing_customers.select("customer_id", "num_orders", "usd_total"),
    )
    txn.commit()
    return orphans
