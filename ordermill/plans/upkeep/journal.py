"""An append-only journal of daily revenue changes from the order feed.

Revenue is tracked by position, keyed by order, customer and month. ``revenue_balances`` stores each
position's opening and current balance, and the message that last updated it. ``revenue_journal`` stores the
entries that reconcile the two balances. Both tables are independent of other jobs' changes to ``fct_orders``.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_year_month, utc_day
from ordermill.functions.money import exact_sum, is_positive
from ordermill.operators.changes import BATCH_COLUMN, select_upserts
from ordermill.operators.joins import join_lookup, filter_by_keys
from ordermill.operators.orders import convert_orders_to_usd
from ordermill.plans.cleaned import read_facts
from ordermill.plans.upkeep.merging import (
    DAYS_PER_PASS,
    get_messages_for_days,
    get_pending_days,
)
from ordermill.plans.upkeep.orders import UNDATED
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import Workspace, materialize
from ordermill.warehouse import Load, Snapshot, UpsertKey, Warehouse, open_warehouse

log = logging.getLogger(__name__)

JOURNAL = "revenue_journal"
BALANCES = "revenue_balances"
# Maximum passes that share one scan of the stored balances. This bounds the rows carried between passes.
PASSES_PER_SCAN = 4

_LAST_POSTED = f"{JOURNAL}/last_posted"
_MONEY = "decimal(24, 2)"
_ORDER = ["order_id"]
_POSITION = ["order_id", "customer_id", "order_month"]
_VERSION = ["changed_at", "message_id"]
_ENTRY = f"""posting_day date, order_id bigint, customer_id bigint, order_month string,
    delta_usd {_MONEY}, balance_usd {_MONEY}"""


def _aggregate_balances(facts: DataFrame, *by: str) -> DataFrame:
    month = F.coalesce(parse_year_month("order_date"), F.lit(UNDATED)).alias(
        "order_month"
    )
    positions = facts.filter(F.isnotnull("order_id")).groupBy(
        "order_id", "customer_id", month, *by
    )
    return positions.agg(
        F.round(exact_sum("usd_amount"), 2).cast(_MONEY).alias("balance_usd")
    )


def _initialize_journal(warehouse: Warehouse, source: str) -> Snapshot:
    txn = warehouse.begin()
    if BALANCES in txn.before:
        return txn.before
    facts = read_facts(warehouse.spark, source)
    opening_balances = _aggregate_balances(facts).withColumn(
        "opening_usd", F.col("balance_usd")
    )
    txn.replace_for_upserts(
        BALANCES, opening_balances, UpsertKey("order_id"), facts.select(_ORDER)
    )
    return txn.commit()


def _build_balance_versions(
    stored_balances: DataFrame, messages: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return a balance version for each day an order changes, valid from ``posting_day`` until ``replaced_on``."""
    stored_versions = stored_balances.filter(F.isnotnull("message_id")).select(
        *_ORDER, *_VERSION
    )
    upserts = select_upserts(
        stored_versions, messages, _ORDER, [F.desc(column) for column in _VERSION]
    )
    # Keep withdrawn orders as zero-balance tombstones so that an older message cannot restore them.
    orders = upserts.withColumn(
        "total_amount", F.when(is_positive("total_amount"), F.col("total_amount"))
    )
    order_window = Window.partitionBy(_ORDER).orderBy("posting_day")
    return _aggregate_balances(
        convert_orders_to_usd(orders, rates), "posting_day", *_VERSION
    ).withColumns(
        {
            "replaced_on": F.lead("posting_day").over(order_window),
            "is_first": F.row_number().over(order_window) == 1,
        }
    )


def _entries(held: DataFrame) -> DataFrame:
    """Build journal entries that post each new balance on ``posting_day`` and reverse old ones on ``replaced_on``."""
    balance = F.col("balance_usd")
    posting = F.struct("posting_day", balance.alias("delta_usd"), "balance_usd")
    reversal = F.struct(
        F.col("replaced_on").alias("posting_day"),
        (-balance).alias("delta_usd"),
        F.lit(0).alias("balance_usd"),
    )
    deltas = held.select(*_POSITION, F.inline(F.array(posting, reversal))).filter(
        F.isnotnull("posting_day")
    )
    sums = (
        F.sum(name).cast(_MONEY).alias(name) for name in ("delta_usd", "balance_usd")
    )
    return (
        deltas.groupBy("posting_day", *_POSITION)
        .agg(*sums)
        .filter(F.col("delta_usd") != 0)
    )


def _closing_balances(held: DataFrame) -> DataFrame:
    """Return closing balances for each order's current position and any position with a nonzero opening balance."""
    is_current = F.isnull("replaced_on")
    amounts = {
        "balance_usd": F.when(is_current, F.col("balance_usd")),
        "opening_usd": F.col("opening_usd"),
    }
    return (
        held.filter(is_current | (F.col("opening_usd") != 0))
        .groupBy(_POSITION)
        .agg(
            *(
                F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY).alias(name)
                for name, amount in amounts.items()
            ),
            *(F.max(F.when(is_current, F.col(name))).alias(name) for name in _VERSION),
        )
    )


def find_unbalanced_positions(balances: DataFrame, entries: DataFrame) -> DataFrame:
    """Return positions whose opening balance plus entries differs from the current balance, with ``difference_usd``."""
    offsets = balances.select(
        *_POSITION, (F.col("opening_usd") - F.col("balance_usd")).alias("delta_usd")
    )
    totals = offsets.union(entries.select(offsets.columns)).groupBy(_POSITION)
    return totals.agg(F.sum("delta_usd").alias("difference_usd")).filter(
        F.col("difference_usd") != 0
    )


def _post_entries(
    txn: Load, stored_balances: DataFrame, messages: DataFrame, rates: DataFrame
) -> DataFrame:
    """Write the journal entries and balances for ``messages``, then reconcile the written data.

    ``stored_balances`` must cover at least the orders in ``messages``. Returns those balances after the update.
    """
    new_versions = materialize(
        _build_balance_versions(stored_balances, messages, rates)
    )
    changed_orders = materialize(
        new_versions.filter("is_first").select(
            *_ORDER, F.col("posting_day").alias("replaced_on")
        )
    )
    flagged_balances = materialize(
        join_lookup(stored_balances, changed_orders, _ORDER, "left")
    )
    history = flagged_balances.filter(F.isnotnull("replaced_on")).unionByName(
        new_versions, allowMissingColumns=True
    )

    entries = txn.append(JOURNAL, _entries(history))
    balances = txn.upsert(
        BALANCES, txn.as_next_batch(_closing_balances(history)), _ORDER
    )
    prior_entries = join_lookup(
        txn.before.read(JOURNAL, like=_ENTRY), changed_orders, _ORDER, "left_semi"
    )
    if mismatch := find_unbalanced_positions(
        balances, prior_entries.unionByName(entries)
    ).first():
        raise ValueError(
            f"The journal misses the balance of order {mismatch.order_id} by {mismatch.difference_usd} dollars"
        )
    return (
        flagged_balances.filter(F.isnull("replaced_on"))
        .drop("replaced_on")
        .unionByName(balances.drop(BATCH_COLUMN))
    )


def _get_messages_to_post(
    feed: DataFrame, closed_days: Sequence[date], days: Sequence[date]
) -> DataFrame:
    """Return the messages to post, one batch per day. Late messages for closed days go into the first batch."""
    posting_day = F.greatest(utc_day("received_at"), F.lit(days[0]))
    orders = feed.filter(F.isnotnull("order_id"))
    messages = orders.select(
        "received_at",
        *_VERSION,
        *_ORDER,
        "customer_id",
        "order_date",
        "total_amount",
        "currency",
    )
    return get_messages_for_days(messages, [*closed_days, *days], 0).withColumns(
        {
            "posting_day": posting_day,
            BATCH_COLUMN: F.datediff(posting_day, F.lit(days[0])) + 1,
        }
    )


def _select_order_keys(message_dfs: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, (df.select(_ORDER) for df in message_dfs))


def _post_passes(
    snapshot: Snapshot,
    feed: DataFrame,
    rates: DataFrame,
    passes: Sequence[Sequence[date]],
    pending: Mapping[date, Mapping[str, int]],
) -> Snapshot:
    """Post and commit each pass in order, scanning the stored balances only once."""
    closed_days = {passes[0][0]: [day for day in pending if day < passes[0][0]]}
    with Workspace():
        queued_messages = [
            _get_messages_to_post(feed, closed_days.get(days[0], []), days)
            for days in passes
        ]
        balances = snapshot.read(
            BALANCES,
            keys=_select_order_keys(queued_messages),
            like=feed.select(_VERSION).schema,
        )
        for days in passes:
            txn = Load(snapshot)
            balances = _post_entries(
                txn, materialize(balances), queued_messages.pop(0), rates
            )
            for day in (*closed_days.get(days[0], []), *days):
                for batch, count in pending[day].items():
                    txn.record(batch, count)
            txn.record(_LAST_POSTED, days[-1].toordinal())
            snapshot = txn.commit()
            log.info(
                "Posted %s to %s as version %d", days[0], days[-1], snapshot.version
            )
            if queued_messages:
                balances = filter_by_keys(balances, _select_order_keys(queued_messages))
    return snapshot


def post_revenue_journal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Post each new day of the order feed to ``revenue_journal``, and return the full journal.

    Each entry records one day's balance change for an order, customer and month. Opening balances
    come from the extract's facts; orders without an id are excluded. Duplicate and superseded
    messages produce no entries, and a pass is committed only if its entries and balances reconcile.

    Posting a day closes it, so ``through`` should be the last complete day. Late-arriving messages
    for a closed day are posted with the next new day.
    """
    if days_per_pass < 1:
        raise ValueError("A pass must hold at least one day")
    feed = read_table(spark, source, "order_feed")
    rates = read_table(spark, source, "exchange_rates")
    snapshot = _initialize_journal(open_warehouse(spark, target), source)
    pending = get_pending_days(snapshot, {JOURNAL: feed}, through)
    while days := [
        day
        for day in pending
        if day.toordinal() > snapshot.applied.get(_LAST_POSTED, 0)
    ]:
        passes = [
            days[start : start + days_per_pass]
            for start in range(0, len(days), days_per_pass)
        ]
        snapshot = _post_passes(
            snapshot, feed, rates, passes[:PASSES_PER_SCAN], pending
        )
        pending = {
            day: batches
            for day, batches in pending.items()
            if day.toordinal() > snapshot.applied[_LAST_POSTED]
        }
    if pending:
        log.warning(
            "Messages of %d closed days wait for the next new day", len(pending)
        )
    amounts = {
        name: F.col(name).cast("double") for name in ("delta_usd", "balance_usd")
    }
    return snapshot.read(JOURNAL, like=_ENTRY).withColumns(amounts)
