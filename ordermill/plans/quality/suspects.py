"""Checks for anomalous orders that pass cleaning but are likely to distort lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.dates import real_date
from ordermill.functions.money import round_to_cents
from ordermill.functions.text import currency_code
from ordermill.operators.joins import join_lookup, filter_by_keys
from ordermill.operators.orders import customer_days, filter_invalid_orders
from ordermill.operators.ranking import covers_position, compute_value_positions
from ordermill.plans.cleaned import read_customers_and_facts
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.scratch import materialize

# Lossless types for amounts < 1e15 and >= 1e15 respectively, with spare precision to multiply without rounding.
_ALL_DIGITS = DecimalType(32, 17)
_HUGE = DecimalType(32, 4)


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return F.min(F.struct(column)) != F.max(F.struct(column))


def _exceeds_median_multiple(amount: Column, median: Column, factor: int) -> Column:
    """Check ``amount > median * factor``, using decimals where floating-point error could affect the result."""
    is_close = F.abs(amount - median * factor) <= amount * 1e-12
    decimal_comparisons = (
        amount.try_cast(dtype) > median.try_cast(dtype) * factor
        for dtype in (_ALL_DIGITS, _HUGE)
    )
    return F.coalesce(
        F.when(is_close, F.coalesce(*decimal_comparisons)), amount > median * factor
    )


def duplicate_order_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate order ids, which inflate lifetime value.

    ``num_versions`` is 1 for exact duplicates, which are safe to drop. For conflicting versions, the
    flags indicate whether the amount, status or customer differs.
    """
    orders = read_table(spark, source, "raw_orders").filter(F.isnotnull("order_id"))
    duplicate_ids = materialize(
        orders.groupBy("order_id").count().filter(F.col("count") > 1).select("order_id")
    )
    schema_columns = [
        name for name in SCHEMAS["raw_orders"].names if name in orders.columns
    ]
    versions = filter_by_keys(orders, duplicate_ids).groupBy(schema_columns).count()
    return versions.groupBy("order_id").agg(
        F.sum("count").alias("num_records"),
        F.count("*").alias("num_versions"),
        _has_multiple_values("total_amount").alias("amount_differs"),
        _has_multiple_values("status").alias("status_differs"),
        _has_multiple_values("customer_id").alias("customer_differs"),
    )


def order_amount_outliers(
    spark: SparkSession, source: str, factor: int = 20, min_orders: int = 5
) -> DataFrame:
    """Find orders above ``factor`` times the customer's median in that currency, such as cents entered as dollars.

    The median is exact (the lower median for an even count) and requires at least ``min_orders`` orders.
    """
    group_keys = ["customer_id", "currency_code"]
    orders = (
        filter_invalid_orders(read_table(spark, source, "raw_orders"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            currency_code().alias("currency_code"),
            "total_amount",
        )
        .dropna(subset=group_keys)
    )
    # The median is at least the minimum, so only groups with a high max/min ratio can contain outliers.
    has_wide_range = F.max("total_amount") > (factor - 0.001) * F.min("total_amount")
    candidate_groups = orders.groupBy(group_keys).agg(
        ((F.count("*") >= min_orders) & has_wide_range).alias("suspect")
    )
    orders = materialize(
        filter_by_keys(
            orders, materialize(candidate_groups.filter("suspect").select(group_keys))
        )
    )

    medians = (
        compute_value_positions(orders, "total_amount", group_keys)
        .filter(covers_position(F.ceil(F.col("total") / 2)))
        .select(*group_keys, F.col("total_amount").alias("median_amount"))
    )
    return join_lookup(
        orders,
        medians,
        group_keys,
        where=_exceeds_median_multiple(
            F.col("total_amount"), F.col("median_amount"), factor
        ),
    )


def orders_before_signup(spark: SparkSession, source: str) -> DataFrame:
    """Find customers with orders that predate their sign-up date in the customer dimension.

    The dimension keeps the latest date, so an updated account and its earlier orders move to a later
    cohort. The result shows the affected customers, the shift in days and the USD amount involved.
    """
    customers, facts = read_customers_and_facts(spark, source)
    signups = customers.select(
        "customer_id", real_date("signup_date").alias("signup_date")
    )
    pre_signup_days = (
        customer_days(facts)
        .join(signups, "customer_id")
        .filter(F.col("order_day") < F.col("signup_date"))
    )
    return pre_signup_days.groupBy("customer_id", "signup_date").agg(
        F.min("order_day").alias("first_order_date"),
        F.datediff("signup_date", F.min("order_day")).alias("days_early"),
        F.sum("num_orders").alias("early_orders"),
        round_to_cents(F.sum("usd")).alias("early_usd"),
    )
