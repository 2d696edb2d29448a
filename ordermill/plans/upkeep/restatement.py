"""Restate the stored facts for late-arriving and corrected exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import round_to_cents, exact_sum, to_usd
from ordermill.functions.text import currency_code
from ordermill.operators.copies import undo_join_fanout
from ordermill.operators.joins import join_lookup, filter_by_keys
from ordermill.operators.rates import (
    RATE_KEY,
    to_raw_rate_schema,
    add_rate_key_to_orders,
    add_rate_key_to_rates,
    get_latest_feed_rates,
)
from ordermill.plans.cleaned import FCT_ORDERS, load_missing_tables
from ordermill.sources.literals import create_empty_dataframe
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize
from ordermill.warehouse import Load, Snapshot, open_warehouse

CURRENT_RATES = "current_rates"
RESTATEMENTS = "rate_restatements"

_RESTATEMENT_SCHEMA = (
    "currency_code string, rate_date string, new_rate double, "
    "old_rows bigint, new_rows bigint, old_usd double, new_usd double"
)


def _has_current_rates(snapshot: Snapshot) -> bool:
    """Return whether the stored rates apply to the stored facts. A full refresh reverts to the extract's rates."""
    return (
        CURRENT_RATES in snapshot
        and snapshot.tables[CURRENT_RATES].replaced_in
        > snapshot.tables[FCT_ORDERS].replaced_in
    )


def get_effective_rates(snapshot: Snapshot, source: str) -> DataFrame:
    """Return the exchange rates used for the stored facts, which new facts must also use."""
    if _has_current_rates(snapshot):
        return snapshot.read(CURRENT_RATES)
    return read_table(snapshot.warehouse.spark, source, "exchange_rates")


def _get_pending_corrections(
    rates: DataFrame, report: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the feed rates not yet applied, with each key's join fan-out under the old rates as ``copies``."""
    pending = get_latest_feed_rates(feed).join(
        report, [*RATE_KEY, "new_rate"], "left_anti"
    )
    rate_counts = rates.groupBy(RATE_KEY).agg(F.count("*").alias("copies"))
    return pending.join(rate_counts, RATE_KEY, "left").fillna({"copies": 1})


def _aggregate_by_rate_key(facts: DataFrame, prefix: str) -> DataFrame:
    usd_total = round_to_cents(exact_sum("usd_amount"))
    return facts.groupBy(RATE_KEY).agg(
        F.count("*").alias(f"{prefix}_rows"), usd_total.alias(f"{prefix}_usd")
    )


def _build_updated_report(
    report: DataFrame,
    corrections: DataFrame,
    old_facts: DataFrame,
    new_facts: DataFrame,
) -> DataFrame:
    """Merge corrections into the report. Keys corrected again keep their baseline, so the comparison is always with the extract."""
    baseline = _aggregate_by_rate_key(old_facts, "old").join(
        report, RATE_KEY, "left_anti"
    )
    baseline = baseline.unionByName(report.select(baseline.columns))
    updates = corrections.join(baseline, RATE_KEY, "left").join(
        _aggregate_by_rate_key(new_facts, "new"), RATE_KEY, "left"
    )
    return report.join(corrections, RATE_KEY, "left_anti").unionByName(
        updates.select(report.columns).fillna(0)
    )


def _restate_facts(load: Load, corrections: DataFrame) -> None:
    existing = load.before.read(FCT_ORDERS)
    # Temporarily rename any source columns that collide with the correction columns.
    aliases = {
        name: f"_om_own_{name}"
        for name in existing.columns
        if name.lower() in corrections.columns
    }
    facts = add_rate_key_to_orders(existing.withColumnsRenamed(aliases))
    # The range filter is pushed down. Facts are upserted by order id, so all rows of an affected order are rewritten.
    in_date_range = F.col("order_date").between(
        *corrections.agg(F.min("rate_date"), F.max("rate_date")).first()
    )
    affected_facts = filter_by_keys(
        facts.filter(in_date_range), corrections.select(RATE_KEY)
    )
    order_ids = materialize(affected_facts.select("order_id").distinct())
    order_facts = add_rate_key_to_orders(
        load.before.read(FCT_ORDERS, keys=order_ids).withColumnsRenamed(aliases)
    )
    order_facts = materialize(join_lookup(order_facts, corrections, RATE_KEY, "left"))
    old_facts = order_facts.filter(F.isnotnull("new_rate"))
    new_facts = undo_join_fanout(
        old_facts.withColumn("usd_amount", to_usd("total_amount", "new_rate")), "copies"
    )
    restated = (
        order_facts.filter(F.isnull("new_rate"))
        .unionByName(new_facts)
        .drop(*corrections.columns)
        .toDF(*existing.columns)
    )

    restated = add_rate_key_to_orders(
        load.upsert(FCT_ORDERS, load.as_next_batch(restated), ["order_id"])
    )
    load.upsert(
        CURRENT_RATES,
        load.as_next_batch(add_rate_key_to_rates(to_raw_rate_schema(corrections))),
        RATE_KEY,
    )
    load.replace(
        RESTATEMENTS,
        _build_updated_report(
            load.before.read(RESTATEMENTS), corrections, old_facts, restated
        ),
    )


def restate_orders_for_new_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restate the stored facts affected by new or corrected feed rates, and report the revenue changes.

    The latest valid message for a currency and date replaces all rows for that key in ``current_rates``, which
    also removes order duplicates caused by duplicate rates. Rates, facts and the report (``rate_restatements``)
    are committed together. Other facts are unchanged, and the job is idempotent.
    """
    warehouse = open_warehouse(spark, target)
    feed = read_table(spark, source, "rate_feed")
    if not _has_current_rates(load_missing_tables(warehouse, source, FCT_ORDERS)):
        rates = read_table(spark, source, "exchange_rates").withColumn(
            "currency_code", currency_code()
        )
        warehouse.publish_all(
            {
                CURRENT_RATES: rates,
                RESTATEMENTS: create_empty_dataframe(spark, _RESTATEMENT_SCHEMA),
            }
        )

    load = warehouse.begin()
    corrections = materialize(
        _get_pending_corrections(
            load.before.read(CURRENT_RATES), load.before.read(RESTATEMENTS), feed
        )
    )
    if not corrections.isEmpty():
        _restate_facts(load, corrections)
        load.commit()
    return warehouse.read(RESTATEMENTS).filter(F.col("old_rows") > 0)
