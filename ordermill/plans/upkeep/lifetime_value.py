"""Incremental updates to the lifetime value report from the customer and order feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.changes import union_with_stored
from ordermill.operators.lifetime_value import (
    customer_totals,
    compute_report_changes,
    build_report_from_totals,
    compute_total_deltas,
)
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS, load_missing_tables
from ordermill.plans.upkeep.merging import (
    DAYS_PER_PASS,
    add_to_totals,
    apply_pending_days,
    merge_customers,
    merge_orders,
)
from ordermill.plans.upkeep.restatement import get_effective_rates
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize
from ordermill.warehouse import Load, Snapshot, UpsertKey, Warehouse, open_warehouse

CLV_REPORT = "clv_report"
# Unrounded totals for every customer id in the facts, including orphan ids kept for late-arriving customers.
CUSTOMER_TOTALS = "customer_totals"

_KEY = ["customer_id"]


def _is_report_current(snapshot: Snapshot) -> bool:
    """Return whether the report exists and its inputs are unchanged since it was last written."""
    latest_input_version = max(
        snapshot.tables[name].changed_in for name in (DIM_CUSTOMERS, FCT_ORDERS)
    )
    return (
        CLV_REPORT in snapshot
        and snapshot.tables[CLV_REPORT].changed_in >= latest_input_version
    )


def _rebuild_report(warehouse: Warehouse) -> None:
    txn = warehouse.begin()
    key = UpsertKey("customer_id", unique=True)
    totals = txn.replace_for_upserts(
        CUSTOMER_TOTALS, customer_totals(txn.before.read(FCT_ORDERS)), key
    )
    txn.replace_for_upserts(
        CLV_REPORT,
        build_report_from_totals(txn.before.read(DIM_CUSTOMERS), totals),
        key,
    )
    txn.commit()


def _update_report(txn: Load, messages: DataFrame, fact_changes: DataFrame) -> None:
    """Apply customer messages and fact changes to the dimension, totals and report tables."""
    for name in (DIM_CUSTOMERS, CUSTOMER_TOTALS, CLV_REPORT):
        txn.prepare_upserts(name, _KEY, unique=True)
    previous_facts = txn.read(FCT_ORDERS, fact_changes.select("order_id"))
    deltas = materialize(compute_total_deltas(previous_facts, fact_changes))
    message_keys = messages.select(_KEY)

    # Scan each table once and reuse the affected rows for both its merge and the report.
    totals = materialize(
        txn.read(CUSTOMER_TOTALS, message_keys.union(deltas.select(_KEY)))
    )
    total_changes = add_to_totals(txn, CUSTOMER_TOTALS, deltas, _KEY, totals)
    customers = txn.read(
        DIM_CUSTOMERS,
        message_keys.union(total_changes.select(_KEY)),
        like=messages.schema,
    )
    customers = materialize(
        customers.select(*_KEY, "full_name", "signup_date", "received_at", "message_id")
    )
    customer_changes = merge_customers(txn, DIM_CUSTOMERS, messages, customers)
    report_changes = compute_report_changes(
        union_with_stored(customers, customer_changes),
        union_with_stored(totals, total_changes),
    )
    txn.upsert(CLV_REPORT, report_changes, _KEY)


def refresh_clv_incrementally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Apply each day of both feeds, upsert only the affected customers into ``clv_report``, and return the report.

    An updated order replaces its previous contribution, even if it moves to another customer, and orphan
    orders are attributed to their customer once it arrives. The dimension, facts and report are committed
    atomically for each day. If another job has changed the dimension or facts, the report is rebuilt first.
    """
    warehouse = open_warehouse(spark, target)
    feeds = {
        DIM_CUSTOMERS: read_table(spark, source, "customer_feed"),
        FCT_ORDERS: read_table(spark, source, "order_feed"),
    }
    if not _is_report_current(
        load_missing_tables(warehouse, source, *feeds, for_upserts=True)
    ):
        _rebuild_report(warehouse)

    def apply_messages(
        txn: Load, customer_messages: DataFrame, order_messages: DataFrame
    ) -> None:
        fact_changes = merge_orders(
            txn, FCT_ORDERS, order_messages, get_effective_rates(txn.before, source)
        )
        _update_report(txn, customer_messages, fact_changes)

    return apply_pending_days(
        warehouse, feeds, apply_messages, through, days_per_pass
    ).read(CLV_REPORT)
