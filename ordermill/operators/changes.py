"""Compute the changes that batches of incoming rows make to a stored table.

Incoming rows carry their batch number. Every function here processes any number of batches in one
pass, with the same result as processing them sequentially, so backfilling a month reads the stored
table once instead of thirty times. Each key's window holds at most one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import first_per_group, cumulative_window

# Metadata columns on changed rows: the batch number (starting at 1) and the tombstone flag.
BATCH_COLUMN = "_om_batch"
DELETED_COLUMN = "_om_deleted"


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstones, the rows that only mark a key as deleted."""
    return (
        df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )


def union_with_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the incoming rows with the stored rows, which are assigned to batch 0."""
    return incoming.unionByName(
        stored.withColumn(BATCH_COLUMN, F.lit(0)), allowMissingColumns=True
    )


def select_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the incoming rows that rank first for their key among stored, earlier and same-batch rows.

    Ties keep the earlier row, so replaying a version is idempotent.
    """
    first_per_batch = first_per_group(
        union_with_stored(stored, incoming), [*keys, BATCH_COLUMN], order_by
    )
    rank_window = cumulative_window(
        Window.partitionBy(*keys).orderBy(*order_by, BATCH_COLUMN)
    )
    return (
        first_per_batch.withColumn(
            "_om_beaten", F.min(BATCH_COLUMN).over(rank_window) < F.col(BATCH_COLUMN)
        )
        .filter(~F.col("_om_beaten") & (F.col(BATCH_COLUMN) > 0))
        .drop("_om_beaten")
    )


def compute_running_totals(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's running totals after every batch in which it has deltas. All other columns are summed."""
    measures = [
        field for field in deltas.schema if field.name not in (*keys, BATCH_COLUMN)
    ]
    per_batch = (
        union_with_stored(stored, deltas)
        .groupBy(*keys, BATCH_COLUMN)
        .agg(*(F.sum(m.name).alias(m.name) for m in measures))
    )
    batch_window = cumulative_window(Window.partitionBy(*keys).orderBy(BATCH_COLUMN))
    totals = {
        m.name: F.sum(m.name).over(batch_window).cast(m.dataType) for m in measures
    }
    return per_batch.withColumns(totals).filter(F.col(BATCH_COLUMN) > 0)


def find_changed_rows(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the inserted and updated rows of ``after``, with ``change_type`` and ``changed_columns``.

    Both inputs must have one row per key. Comparisons are null-safe, including on the key.
    """
    old = before.select(F.struct(key, *columns).alias("old"))
    joined = after.join(old, F.col(key).eqNullSafe(F.col(f"old.{key}")), "left")
    changed_columns = F.concat_ws(
        ",", *(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), c) for c in columns)
    )
    existed = F.isnotnull("old")
    return joined.filter(~existed | (changed_columns != "")).select(
        key,
        *columns,
        F.when(existed, "updated").otherwise("inserted").alias("change_type"),
        F.when(existed, changed_columns).alias("changed_columns"),
    )
