"""Cohort reports that group customers by sign-up month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    LAST_DAY,
    month_label,
    to_month_index,
    date_to_month_index,
    signup_cohort,
)
from ordermill.functions.money import to_decimal, exact_sum, coalesce_zero, safe_divide
from ordermill.operators.joins import join_one_to_one
from ordermill.operators.orders import customer_months
from ordermill.operators.ranking import (
    covers_position,
    cumulative_window,
    top_n_per_group,
    compute_value_positions,
)
from ordermill.plans.cleaned import read_customers_and_facts, read_lifetime_values
from ordermill.sources.scratch import materialize


def cohort_value_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return customer, buyer and order counts, and total, mean and exact median lifetime value per cohort.

    The mean and median include customers without orders. Customers without a valid sign-up date
    form the null cohort.
    """
    order_count = F.col("total_orders_placed")
    value_positions = compute_value_positions(
        read_lifetime_values(spark, source),
        "lifetime_value_usd",
        by=["customer_cohort"],
        also=[
            F.count_if(order_count > 0).alias("buyers"),
            F.sum(order_count).alias("orders"),
        ],
    )
    value = to_decimal("lifetime_value_usd")
    median_position = (F.col("total") + 1) / 2

    def value_at(position: Column) -> Column:
        return F.max(F.when(covers_position(position), value))

    total_value = F.sum(value * F.col("ties"))
    return value_positions.groupBy("customer_cohort").agg(
        F.sum("ties").alias("num_customers"),
        F.sum("buyers").alias("num_buyers"),
        F.sum("orders").alias("num_orders"),
        total_value.cast("double").alias("total_value_usd"),
        safe_divide(total_value, F.sum("ties")).alias("mean_value_usd"),
        safe_divide(
            value_at(F.floor(median_position)) + value_at(F.ceil(median_position)),
            F.lit(2),
        ).alias("median_value_usd"),
    )


def top_customers_per_cohort(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return each cohort's top ``count`` customers by lifetime value, with their share of the cohort total.

    Ties are broken by ascending customer id. Customers with no spend are excluded.
    """
    buyers = materialize(
        read_lifetime_values(spark, source).filter(F.col("lifetime_value_usd") > 0)
    )
    cohort_totals = buyers.groupBy("customer_cohort").agg(
        exact_sum("lifetime_value_usd").alias("usd")
    )
    sort_order = [F.desc("lifetime_value_usd"), F.asc("customer_id")]
    top_customers = top_n_per_group(
        buyers, ["customer_cohort"], sort_order, count, "position"
    )
    return join_one_to_one(top_customers, cohort_totals, ["customer_cohort"]).select(
        "customer_cohort",
        "position",
        "customer_id",
        "full_name",
        "lifetime_value_usd",
        safe_divide("lifetime_value_usd", "usd").alias("cohort_share"),
    )


def cohort_retention_curve(
    spark: SparkSession, source: str, last: date = LAST_DAY
) -> DataFrame:
    """Return each cohort's monthly retention rate and cumulative revenue per customer through ``last``.

    Months without orders are included. Orders placed before the sign-up month are assigned to age 0.
    """
    customers, facts = read_customers_and_facts(spark, source)
    cohort = F.col("cohort")
    last_month = date_to_month_index(last)
    members = customers.select(
        "customer_id", to_month_index(signup_cohort().cast("date")).alias("cohort")
    )
    members = members.filter(F.isnotnull("customer_id") & (cohort <= last_month))
    cohort_ages = (
        members.groupBy(cohort)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), last_month - cohort)))
    )
    activity = (
        customer_months(facts, last)
        .join(members, "customer_id")
        .groupBy(
            "customer_id",
            cohort,
            F.greatest(F.col("month") - cohort, F.lit(0)).alias("age_months"),
        )
        .agg(F.sum("usd").alias("usd"))
        .groupBy(cohort, "age_months")
        .agg(F.count("*").alias("active"), F.sum("usd").alias("usd"))
    )
    cumulative_usd = F.sum(coalesce_zero("usd")).over(
        cumulative_window(Window.partitionBy(cohort).orderBy("age_months"))
    )
    return cohort_ages.join(activity, ["cohort", "age_months"], "left").select(
        month_label(cohort).alias("customer_cohort"),
        "age_months",
        "cohort_size",
        coalesce_zero("active").alias("active_customers"),
        safe_divide(coalesce_zero("active"), "cohort_size").alias("retention"),
        coalesce_zero("usd").cast("double").alias("revenue_usd"),
        safe_divide(cumulative_usd, "cohort_size").alias("cumulative_usd_per_customer"),
    )
