"""Shared steps for applying message batches within a load transaction, used by daily merges and streams."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_day
from ordermill.functions.money import is_positive
from ordermill.operators.changes import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    compute_running_totals,
    select_upserts,
)
from ordermill.operators.customers import clean_contacts, latest_signup_first
from ordermill.operators.joins import fits_broadcast
from ordermill.operators.orders import convert_orders_to_usd
from ordermill.operators.tables import union_tables
from ordermill.sources.scratch import Workspace, materialize
from ordermill.warehouse import Load, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Each pass reads the stored tables once for all its days. An interruption loses only the pass in progress.
DAYS_PER_PASS = 21


def get_pending_days(
    snapshot: Snapshot, feeds: Mapping[str, DataFrame], through: date | None
) -> dict[date, dict[str, int]]:
    """Return the pending days in order, with message counts per table. A day is reprocessed if its count changes."""
    deliveries = union_tables(
        {table: feed.select("received_at") for table, feed in feeds.items()}, "table"
    )
    pending: dict[date, dict[str, int]] = {}
    for day, table, count in sorted(
        deliveries.groupBy(utc_day("received_at"), "table").count().collect()
    ):
        if day <= (through or day) and snapshot.applied.get(f"{table}/{day}") != count:
            pending.setdefault(day, {})[f"{table}/{day}"] = count
    return pending


def get_messages_for_days(
    feed: DataFrame, days: Sequence[date], base_version: int
) -> DataFrame:
    """Return the messages received on ``days``, with one batch number per day starting at ``base_version + 1``."""
    day_position = F.array_position(F.lit(list(days)), utc_day("received_at"))
    # The range filter enables file skipping. A small slice of a large feed is only estimated as small once materialized.
    start = datetime.combine(days[0], time.min, timezone.utc)
    end = datetime.combine(days[-1], time.max, timezone.utc)
    messages = feed.filter(
        F.col("received_at").between(start, end) & (day_position > 0)
    )
    messages = messages.withColumn(BATCH_COLUMN, day_position + base_version)
    return messages if fits_broadcast(messages) else materialize(messages)


def apply_pending_days(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    apply_messages: Callable[..., object],
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> Snapshot:
    """Apply each pending UTC day of ``received_at``, up to ``through``, as one batch and one version.

    ``feeds`` maps each table to its feed. ``apply_messages`` is called with a load transaction followed by
    each feed's messages for the days in one pass. Each pass is committed before the next begins.
    """
    if days_per_pass < 1:
        raise ValueError("A pass must hold at least one day")
    snapshot = warehouse.snapshot()
    pending = get_pending_days(snapshot, feeds, through)
    for offset in range(0, len(pending), days_per_pass):
        load, days = Load(snapshot), list(pending)[offset : offset + days_per_pass]
        with Workspace():
            apply_messages(
                load,
                *(
                    get_messages_for_days(feed, days, snapshot.version)
                    for feed in feeds.values()
                ),
            )
        for day in days:
            for batch_key, count in pending[day].items():
                load.record(batch_key, count)
            snapshot = load.commit()
            log.info("Applied the messages of %s as version %d", day, snapshot.version)
    return snapshot


def merge_customers(
    load: Load, table: str, messages: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Clean and upsert the messages that supersede a customer's existing row, and return the changes.

    The latest sign-up date takes precedence, as in cleaning. Ties go to the later message, and to any message over
    an extract row. If already read, pass the stored rows as ``existing``, covering at least the customers in ``messages``.
    """
    key = ["customer_id"]
    if existing is None:
        existing = load.before.read(
            table, keys=messages.select(key), like=messages.schema
        )
    existing = existing.select(*key, "signup_date", "received_at", "message_id")
    order_by = [latest_signup_first(), F.desc("received_at"), F.desc("message_id")]
    upserts = select_upserts(existing, messages, key, order_by)
    return load.upsert(table, clean_contacts(upserts), key)


def merge_orders(
    load: Load, table: str, messages: DataFrame, rates: DataFrame
) -> DataFrame:
    """Upsert the facts of each order that has a newer message, and return the changes.

    A version with an invalid amount deletes its order. The tombstone keeps that version's
    timestamp, so an older message cannot restore the order.
    """
    key = ["order_id"]
    version_columns = ["changed_at", "message_id"]
    messages = messages.filter(F.isnotnull("order_id")).drop("received_at")
    existing = load.before.read(
        table, keys=messages.select(key), like=messages.schema, with_deleted=True
    )
    # Skip extract rows, which make up most of the table, because any message supersedes them.
    existing = existing.filter(F.isnotnull("message_id")).select(*key, *version_columns)
    upserts = select_upserts(
        existing, messages, key, [F.desc(column) for column in version_columns]
    )
    # With a null amount and currency, tombstones match no rate and can go through the same plan as the facts.
    is_valid = is_positive("total_amount")
    updates = {DELETED_COLUMN: F.when(~is_valid, True)} | {
        c: F.when(is_valid, F.col(c)) for c in ("total_amount", "currency")
    }
    return load.upsert(
        table, convert_orders_to_usd(upserts.withColumns(updates), rates), key
    )


def add_to_totals(
    load: Load,
    table: str,
    deltas: DataFrame,
    key: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add deltas to the stored totals by key, and return the updated totals for those keys.

    If already read, pass the stored totals as ``existing``, covering at least the keys in ``deltas``.
    """
    if existing is None:
        existing = load.before.read(table, keys=deltas.select(*key), like=deltas.schema)
    return load.upsert(table, compute_running_totals(existing, deltas, key), key)
