"""Reports on customer lifetime value (CLV) and its distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.money import (
    round_to_cents,
    to_decimal,
    coalesce_zero,
    safe_divide,
)
from ordermill.functions.text import status_code
from ordermill.operators.exports import get_accepted_lines, parse_order_lines
from ordermill.operators.joins import join_lookup
from ordermill.operators.lifetime_value import customer_totals, compute_lifetime_values
from ordermill.operators.orders import clean_orders
from ordermill.operators.ranking import (
    rows_above,
    cumulative_window,
    compute_value_positions,
    whole,
)
from ordermill.plans.cleaned import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    load_missing_tables,
    read_customers_and_facts,
    read_lifetime_values,
    get_snapshot,
)
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import ORDER_EXPORT_SCHEMA
from ordermill.sources.scratch import materialize
from ordermill.warehouse import open_warehouse


def clv_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each customer's order count, lifetime value in USD and cohort, sorted by descending value.

    Reads ``dim_customers`` and ``fct_orders`` from ``source`` if it is a warehouse. Otherwise reads
    them from ``target``, loading them from the raw tables first if they are missing. Orders are
    included regardless of status, and customers without orders have a value of 0.
    """
    snapshot = get_snapshot(spark, source)
    if DIM_CUSTOMERS not in snapshot or FCT_ORDERS not in snapshot:
        snapshot = load_missing_tables(
            open_warehouse(spark, target), source, DIM_CUSTOMERS, FCT_ORDERS
        )
    report = compute_lifetime_values(
        snapshot.read(DIM_CUSTOMERS), snapshot.read(FCT_ORDERS)
    )
    # The secondary sort key avoids skew by spreading the many zero-value customers across partitions.
    return report.orderBy(F.desc("lifetime_value_usd"), "customer_id")


def clv_by_order_status(spark: SparkSession, source: str) -> DataFrame:
    """Break down each customer's gross lifetime value into cancelled, refunded and net amounts."""
    customers, facts = read_customers_and_facts(spark, source)
    status = F.col("status")
    measure_filters = {
        "gross_usd": F.lit(True),
        "cancelled_usd": status == "cancelled",
        "refunded_usd": status == "refunded",
        "net_usd": status.isNull() | ~status.isin("cancelled", "refunded"),
    }
    totals = (
        facts.select(
            "customer_id",
            status_code().alias("status"),
            to_decimal("usd_amount").alias("usd"),
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("usd"))).alias(name)
                for name, condition in measure_filters.items()
            )
        )
    )
    breakdown = customers.select("customer_id").join(totals, "customer_id", "left")
    return breakdown.withColumns(
        {name: round_to_cents(coalesce_zero(name)) for name in measure_filters}
    )


def clv_with_store_orders(spark: SparkSession, source: str) -> DataFrame:
    """Add in-store orders, which are not in the extract, to each customer's lifetime value.

    Store orders are the accepted lines of the order exports, cleaned like any other order. Identical
    lines are deduplicated, and lines whose order id is already in the extract are excluded.
    """
    accepted_lines = get_accepted_lines(
        parse_order_lines(read_table(spark, source, "order_export_lines"))
    )
    existing_ids = read_table(spark, source, "raw_orders").select("order_id").distinct()
    orders = join_lookup(
        materialize(accepted_lines.select(ORDER_EXPORT_SCHEMA.names).distinct()),
        existing_ids,
        ["order_id"],
        "left_anti",
    )
    store_totals = customer_totals(
        clean_orders(orders, read_table(spark, source, "exchange_rates"))
    )
    store_usd = F.round(coalesce_zero("usd"), 2)
    report = read_lifetime_values(spark, source)
    return report.join(store_totals, "customer_id", "left").select(
        *report.columns,
        coalesce_zero("num_orders").alias("store_orders"),
        store_usd.cast("double").alias("store_value_usd"),
        round_to_cents(to_decimal("lifetime_value_usd") + store_usd).alias(
            "combined_value_usd"
        ),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def clv_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Summarize lifetime value by customer decile, with the highest values in decile 1.

    Deciles are exact but avoid ranking all customers in a single partition: each distinct value
    covers a range of row positions, and its customers are allocated to the deciles that range overlaps.
    """
    value = F.col("lifetime_value_usd")
    total_customers = F.col("total")
    decile = F.col("decile")
    start = rows_above()
    end = rows_above() + F.col("ties")

    def decile_at(position: Column) -> Column:
        return (_integer_divide(position * 10, total_customers) + 1).cast("int")

    def decile_end(decile_number: Column) -> Column:
        return _integer_divide(decile_number * total_customers + 9, F.lit(10))

    overlap_count = F.least(end, decile_end(decile)) - F.greatest(
        start, decile_end(decile - 1)
    )
    deciles = (
        compute_value_positions(
            read_lifetime_values(spark, source), "lifetime_value_usd"
        )
        .withColumn(
            "decile", F.explode(F.sequence(decile_at(start), decile_at(end - 1)))
        )
        .filter(overlap_count > 0)
        .groupBy(decile)
        .agg(
            F.sum(overlap_count).alias("num_customers"),
            F.min(value).alias("min_value_usd"),
            F.max(value).alias("max_value_usd"),
            F.sum(to_decimal(value) * overlap_count).alias("total_value_usd"),
        )
    )
    decile_window = Window.orderBy(decile)
    total = F.sum("total_value_usd")
    return deciles.withColumns(
        {
            "total_value_usd": F.col("total_value_usd").cast("double"),
            "cumulative_share": safe_divide(
                total.over(cumulative_window(decile_window)),
                total.over(whole(decile_window)),
            ),
        }
    )


def approx_clv_percentiles(
    spark: SparkSession, source: str, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate lifetime value percentiles per cohort (``unknown`` if null) and for ``all`` customers.

    Each estimate is an observed value with a rank error of at most 0.1% of the group size.
    Only small quantile summaries are shuffled, rather than customer rows.
    """
    groups = F.array(F.coalesce("customer_cohort", F.lit("unknown")), F.lit("all"))
    estimates = F.percentile_approx(
        "lifetime_value_usd", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        read_lifetime_values(spark, source)
        .withColumn("cohort_group", F.explode(groups))
        .groupBy("cohort_group")
        .agg(F.count("*").alias("num_customers"), estimates.alias("estimates"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
                "percentile", "value_usd"
            ),
        )
        .select("cohort_group", "percentile", "num_customers", "value_usd")
    )
