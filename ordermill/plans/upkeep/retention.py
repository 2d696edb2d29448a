"""Erase the PII of dormant customers while preserving all orders and revenue."""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.contacts import EMAIL_PLACEHOLDER
from ordermill.functions.dates import real_date
from ordermill.functions.money import round_to_cents, exact_sum, coalesce_zero
from ordermill.operators.joins import fits_broadcast, join_lookup
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS, read_cleaned
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import Workspace, materialize
from ordermill.warehouse import Load, Snapshot, open_warehouse

log = logging.getLogger(__name__)

ERASURE_LOG = "erased_customers"
# PII columns and their replacement values.
ERASED_VALUES = {
    "full_name": None,
    "email": EMAIL_PLACEHOLDER,
    "phone": None,
    "note": None,
}

_KEY = ["customer_id"]
_RAW_DATE_COLUMNS = {"raw_customers": "signup_date", "raw_orders": "order_date"}
# Merged feeds add activity that is not in the extract.
_STORED_DATE_COLUMNS = {DIM_CUSTOMERS: "signup_date", FCT_ORDERS: "order_date"}


def get_last_erasure_version(snapshot: Snapshot) -> int:
    """Return the version committed by the latest erasure, or 0. Files of earlier versions may have been deleted."""
    return snapshot.table(ERASURE_LOG).changed_in if ERASURE_LOG in snapshot else 0


def _get_last_activity(date_sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Return each customer's latest valid date across the (DataFrame, date column) pairs as ``last_active``."""
    activity_dfs = (
        df.select(*_KEY, real_date(column).alias("day")) for df, column in date_sources
    )
    latest = (
        functools.reduce(DataFrame.union, activity_dfs)
        .groupBy(_KEY)
        .agg(F.max("day").alias("last_active"))
    )
    return latest.dropna()


def _contains_pii(df: DataFrame) -> Column:
    conditions = (
        ~F.col(name).eqNullSafe(value)
        for name, value in ERASED_VALUES.items()
        if name in df.columns
    )
    return functools.reduce(operator.or_, conditions, F.lit(False))


def erase_pii(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return all rows, replacing PII with ``ERASED_VALUES`` for the given ``customer_ids``, which must be distinct."""

    def redact(subset: DataFrame) -> DataFrame:
        flagged = join_lookup(
            subset, customer_ids.withColumn("_om_erase", F.lit(True)), _KEY, "left"
        )
        pii_columns = [name for name in ERASED_VALUES if name in df.columns]
        replacements = {
            name: F.when(F.col("_om_erase"), ERASED_VALUES[name]).otherwise(F.col(name))
            for name in pii_columns
        }
        return flagged.withColumns(replacements).drop("_om_erase")

    if fits_broadcast(customer_ids):
        return redact(df)
    # Few facts have a note, so join only the rows with PII to avoid shuffling the rest.
    return redact(df.filter(_contains_pii(df))).union(df.filter(~_contains_pii(df)))


def _erase_stored_pii(load: Load, table: str, customer_ids: DataFrame) -> bool:
    """Rewrite a table if it contains PII for these customers. An upsert would leave the PII in the superseded files."""
    df = load.before.read(table, with_deleted=True)
    if "customer_id" not in df.columns or ERASED_VALUES.keys().isdisjoint(df.columns):
        return False
    if join_lookup(
        df.filter(_contains_pii(df)).select(_KEY), customer_ids, _KEY, "left_semi"
    ).isEmpty():
        return False
    if partition_column := load.before.table(table).partitioned_by:
        load.replace_partitions(table, erase_pii(df, customer_ids), partition_column)
    else:
        load.rewrite(table, erase_pii(df, customer_ids))
    return True


def _erase_customers(
    load: Load, source: str, customer_ids: DataFrame, cutoff: date
) -> Snapshot:
    snapshot = load.before
    rewritten_tables = [
        name for name in snapshot.tables if _erase_stored_pii(load, name, customer_ids)
    ]
    missing_tables = [
        name for name in (DIM_CUSTOMERS, FCT_ORDERS) if name not in snapshot
    ]
    cleaned_dfs = read_cleaned(load.warehouse.spark, source, *missing_tables)
    load.replace_all(
        {
            name: erase_pii(df, customer_ids)
            for name, df in zip(missing_tables, cleaned_dfs, strict=True)
        }
    )
    unlogged_ids = customer_ids.join(
        snapshot.read(ERASURE_LOG, like=customer_ids.schema), _KEY, "left_anti"
    )
    if not rewritten_tables and not missing_tables and unlogged_ids.isEmpty():
        return snapshot
    load.append(ERASURE_LOG, unlogged_ids.withColumn("cutoff", F.lit(cutoff)))
    return load.commit()


def _build_erasure_report(
    snapshot: Snapshot, activity: DataFrame, cutoff: date
) -> DataFrame:
    facts = snapshot.read(FCT_ORDERS, like="note string")
    totals = facts.groupBy(_KEY).agg(
        F.count("*").alias("facts"),
        F.count("note").alias("notes"),
        exact_sum("usd_amount").alias("usd"),
    )
    customers = snapshot.read(DIM_CUSTOMERS).select(
        *_KEY, "full_name", "email", "phone"
    )
    return (
        customers.join(activity, _KEY, "left")
        .join(totals, _KEY, "left")
        .select(
            *customers.columns,
            "last_active",
            (F.col("last_active") < cutoff).eqNullSafe(True).alias("erased"),
            coalesce_zero("facts").alias("num_facts"),
            coalesce_zero("notes").alias("num_notes"),
            round_to_cents(coalesce_zero("usd")).alias("usd_total"),
        )
    )


def erase_dormant_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Erase the PII of customers last active before ``cutoff``, and return every stored customer with their totals.

    Activity is any valid sign-up or order date in the extract or the stored tables; customers with no such date
    are not erased. Name, email, phone and order notes are erased from every target table that has a
    ``customer_id``, and the ids are logged in ``erased_customers``. A missing dimension or fact table is
    loaded from the extract with the PII already erased. The source is not modified, and the job is idempotent.

    Superseded folders written by this run are deleted. Those from earlier runs are listed in a warning and by
    ``unused_folders``: the erasure is complete only once you have deleted them.
    """
    warehouse = open_warehouse(spark, target)
    load = warehouse.begin()
    date_sources = [
        (read_table(spark, source, table), column)
        for table, column in _RAW_DATE_COLUMNS.items()
    ]
    date_sources += [
        (load.before.read(table), column)
        for table, column in _STORED_DATE_COLUMNS.items()
        if table in load.before
    ]
    activity = materialize(_get_last_activity(date_sources))
    with Workspace():
        snapshot = _erase_customers(
            load,
            source,
            materialize(activity.filter(F.col("last_active") < cutoff).select(_KEY)),
            cutoff,
        )
    remaining_folders = (
        warehouse.unused_folders()
        if snapshot is load.before
        else warehouse.remove_own_unused_folders()
    )
    if remaining_folders:
        log.warning(
            "Erased details may remain until you remove these unused folders: %s",
            ", ".join(remaining_folders),
        )
    return _build_erasure_report(snapshot, activity, cutoff)
