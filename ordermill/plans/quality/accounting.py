"""Quality gate, reconciliation and audit checks between the raw orders and the published facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import real_date
from ordermill.functions.money import exact_sum, is_positive, coalesce_zero
from ordermill.functions.text import USD, currency_code
from ordermill.operators.joins import (
    join_one_to_one,
    flag_unmatched_rows,
    filter_by_keys,
)
from ordermill.operators.orders import (
    applicable_rate,
    clean_orders,
    explain_conversion,
    filter_invalid_orders,
)
from ordermill.operators.rates import (
    RATE_KEY,
    add_rate_key_to_orders,
    add_rate_key_to_rates,
)
from ordermill.operators.sampling import stratified_sample
from ordermill.plans.cleaned import read_facts
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import EXTRACT_TABLES
from ordermill.warehouse import open_warehouse

VIOLATION_COLUMNS = ("invalid_amounts", "missing_currency", "orphans", "unrated")


def _sum_if(condition: Column, measure: str) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col(measure))))


def _count_daily_violations(
    customers: DataFrame, orders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count orders, each of the ``VIOLATION_COLUMNS`` and the expected ``fact_rows`` per ``order_day``."""
    order_counts = (
        flag_unmatched_rows(
            add_rate_key_to_orders(orders), customers, "customer_id", "_om_orphan"
        )
        .groupBy(RATE_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_positive("total_amount")).alias("valid"),
            F.count_if("_om_orphan").alias("orphans"),
        )
    )
    rate_counts = (
        add_rate_key_to_rates(rates)
        .groupBy(RATE_KEY)
        .agg(F.count("*").alias("quotes"), F.count(applicable_rate()).alias("rates"))
    )
    currency = F.col("currency_code")
    return (
        order_counts.join(rate_counts, RATE_KEY, "left")
        .groupBy(real_date("rate_date").alias("order_day"))
        .agg(
            F.sum("orders").alias("num_orders"),
            F.sum(F.col("orders") - F.col("valid")).alias("invalid_amounts"),
            _sum_if(currency.isNull(), "orders").alias("missing_currency"),
            F.sum("orphans").alias("orphans"),
            _sum_if((currency != USD) & (coalesce_zero("rates") == 0), "orders").alias(
                "unrated"
            ),
            F.sum(F.col("valid") * F.coalesce("quotes", F.lit(1))).alias("fact_rows"),
        )
    )


def quality_gated_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_fault_percent: int = 10,
) -> DataFrame:
    """Publish facts for the order dates that pass a quality gate, and quarantine the remaining orders.

    A day passes if none of the four violation types affects more than ``max_fault_percent`` of its
    orders. Orders without a valid date never pass. The gate results are returned and published as
    ``order_day_verdicts``, together with ``passed_facts`` and the quarantined raw rows in ``held_orders``.
    """
    customers, orders, rates = (
        read_table(spark, source, table) for table in EXTRACT_TABLES
    )
    passed = F.isnotnull("order_day") & (
        F.greatest(*VIOLATION_COLUMNS) * 100 <= F.col("num_orders") * max_fault_percent
    )
    gate_results = _count_daily_violations(customers, orders, rates).select(
        "order_day",
        "num_orders",
        *VIOLATION_COLUMNS,
        passed.alias("passed"),
        F.when(passed, F.col("fact_rows")).otherwise(0).alias("published_rows"),
    )
    txn = open_warehouse(spark, target).begin()
    gate_results = txn.replace("order_day_verdicts", gate_results)

    def filter_orders_by_day(condition: Column) -> DataFrame:
        matching_days = gate_results.filter(condition).select(
            F.col("order_day").alias("_om_day")
        )
        return filter_by_keys(
            orders.withColumn("_om_day", real_date("order_date")), matching_days
        ).drop("_om_day")

    passed_orders = filter_orders_by_day(F.col("passed"))
    quarantined_orders = filter_orders_by_day(~F.col("passed"))
    txn.replace_all(
        {
            "passed_facts": clean_orders(passed_orders, rates),
            "held_orders": quarantined_orders,
        }
    )
    txn.commit()
    return gate_results


def reconcile_raw_to_facts(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts and USD totals per currency across raw orders, facts and the lifetime-value report.

    ``raw_rows - dropped_rows + added_rows = fact_rows``, where added rows are join fan-out from duplicate rates,
    and ``fact_usd = reported_usd + orphan_usd``, where orphans are orders with no matching customer.
    """
    customers, orders, rates = (
        read_table(spark, source, table) for table in EXTRACT_TABLES
    )
    raw_counts = orders.groupBy(currency_code().alias("currency_code")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_positive("total_amount")).alias("dropped_rows"),
    )
    customer_totals = (
        explain_conversion(filter_invalid_orders(orders), rates)
        .groupBy("customer_id", currency_code().alias("currency_code"))
        .agg(
            F.count("*").alias("facts"),
            F.count("rate_used").alias("converted"),
            exact_sum("usd_amount").alias("usd"),
        )
    )
    known_customers = customers.select(
        "customer_id", F.lit(True).alias("known")
    ).distinct()
    fact_totals = (
        customer_totals.join(known_customers, "customer_id", "left")
        .groupBy("currency_code")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum("converted").alias("converted_rows"),
            F.sum("usd").alias("fact_usd"),
            _sum_if(F.col("known"), "usd").alias("reported_usd"),
            _sum_if(F.isnull("known"), "usd").alias("orphan_usd"),
        )
    )
    return join_one_to_one(raw_counts, fact_totals, ["currency_code"], "left").select(
        "currency_code",
        "raw_rows",
        "dropped_rows",
        (coalesce_zero("fact_rows") - F.col("raw_rows") + F.col("dropped_rows")).alias(
            "added_rows"
        ),
        *(coalesce_zero(name).alias(name) for name in ("fact_rows", "converted_rows")),
        *(
            coalesce_zero(name).cast("double").alias(name)
            for name in ("fact_usd", "reported_usd", "orphan_usd")
        ),
    )


def audit_sample_by_currency(
    spark: SparkSession, source: str, seed: int = 0, size: int = 100
) -> DataFrame:
    """Return a stratified random sample of ``size`` facts per currency for manually auditing conversions.

    Sampling is uniform within each currency. The same input and seed produce the same sample on any
    cluster, so an auditor can reproduce it.
    """
    facts = read_facts(spark, source).withColumn("currency_code", currency_code())
    return stratified_sample(facts, "currency_code", size, seed)
