"""Customer lifetime value, computed from all facts or incrementally from their changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import signup_cohort
from ordermill.functions.money import round_to_cents, exact_sum, coalesce_zero
from ordermill.operators.changes import BATCH_COLUMN, union_with_stored, drop_tombstones
from ordermill.operators.joins import join_lookup
from ordermill.operators.orders import filter_dated_orders
from ordermill.operators.ranking import cumulative_window

# Per-customer totals: the fact count, the count of facts with an order id, and the exact USD amount.
TOTAL_COLUMNS = ("num_facts", "num_orders", "usd")


def customer_totals(facts: DataFrame, *by: str) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per non-null ``customer_id``, known or not, and any extra ``by`` columns."""
    return (
        facts.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", *by)
        .agg(
            F.count("*").alias("num_facts"),
            F.count("order_id").alias("num_orders"),
            exact_sum("usd_amount").alias("usd"),
        )
    )


def _select_report_columns(
    customers_with_totals: DataFrame, *extra_columns: str
) -> DataFrame:
    return customers_with_totals.select(
        "customer_id",
        "full_name",
        coalesce_zero("num_orders").alias("total_orders_placed"),
        round_to_cents(coalesce_zero("usd")).alias("lifetime_value_usd"),
        signup_cohort().alias("customer_cohort"),
        *extra_columns,
    )


def build_report_from_totals(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the :func:`compute_lifetime_values` report from precomputed :func:`customer_totals`."""
    return _select_report_columns(
        customers.select("customer_id", "full_name", "signup_date").join(
            totals, "customer_id", "left"
        )
    )


def compute_lifetime_values(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each customer's order count, lifetime value and sign-up month; totals are 0 without orders.

    Facts are aggregated before the join, so even the busiest account joins as a single row. Facts of
    unknown customers are excluded.
    """
    return build_report_from_totals(customers, customer_totals(facts))


def compute_rfm_measures(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and ``monetary_usd`` from dated facts through ``as_of``."""
    return (
        filter_dated_orders(facts.filter(F.isnotnull("customer_id")), as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_day")).alias("recency_days"),
            F.count("*").alias("frequency"),
            round_to_cents(exact_sum("usd_amount")).alias("monetary_usd"),
        )
    )


def compute_total_deltas(stored_facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the deltas that each batch of changed orders applies to the affected customers' ``TOTAL_COLUMNS``.

    ``stored_facts`` holds the existing facts of the orders in ``changes``. Each version of an order is
    added in its own batch and retracted in the batch that supersedes it.
    """
    versions = customer_totals(
        drop_tombstones(union_with_stored(stored_facts, changes)),
        "order_id",
        BATCH_COLUMN,
    )
    previous_batch = F.lag(BATCH_COLUMN, default=0).over(
        Window.partitionBy("order_id").orderBy(BATCH_COLUMN)
    )
    next_batches = changes.select("order_id", BATCH_COLUMN).distinct()
    next_batches = next_batches.select(
        "order_id",
        F.col(BATCH_COLUMN).alias("_next"),
        previous_batch.alias(BATCH_COLUMN),
    )
    entries = F.array(
        F.struct(BATCH_COLUMN, *TOTAL_COLUMNS),
        F.struct(
            F.col("_next").alias(BATCH_COLUMN),
            *((-F.col(total)).alias(total) for total in TOTAL_COLUMNS),
        ),
    )
    deltas = join_lookup(
        versions, next_batches, ["order_id", BATCH_COLUMN], "left"
    ).select("customer_id", F.inline(entries))
    return deltas.filter(F.col(BATCH_COLUMN) > 0)


def compute_report_changes(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the report rows of known customers after each batch that affects them.

    Both inputs hold the history of the affected customers: their stored row and their changes.
    """
    profiles = customers.select(
        "customer_id",
        BATCH_COLUMN,
        F.struct("full_name", "signup_date").alias("profile"),
    )
    sums = totals.select(
        "customer_id", BATCH_COLUMN, F.struct(*TOTAL_COLUMNS).alias("sums")
    )
    latest_values = {
        name: F.last(name, ignorenulls=True) for name in ("profile", "sums")
    }
    batch_window = cumulative_window(
        Window.partitionBy("customer_id").orderBy(BATCH_COLUMN)
    )
    states = (
        profiles.unionByName(sums, allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy("customer_id", BATCH_COLUMN)
        .agg(*(value.alias(name) for name, value in latest_values.items()))
        .withColumns(
            {name: value.over(batch_window) for name, value in latest_values.items()}
        )
        .filter(F.isnotnull("profile") & (F.col(BATCH_COLUMN) > 0))
    )
    return _select_report_columns(
        states.select("customer_id", BATCH_COLUMN, "profile.*", "sums.*"), BATCH_COLUMN
    )
