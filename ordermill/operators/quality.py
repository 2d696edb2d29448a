"""Checks of the uncleaned tables.

The checks see the data as the source database does. Text is compared raw, and only plain spaces
count as blank, so they report some rows that cleaning repairs and miss some that it drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_number
from ordermill.functions.text import USD, is_null_or_spaces
from ordermill.operators.customers import source_order
from ordermill.operators.joins import join_lookup, flag_unmatched_rows
from ordermill.sources.scratch import materialize


def has_nonpositive_amount() -> Column:
    """For an order: whether its amount is a number of at most 0."""
    return F.col("total_amount") <= 0


def find_duplicate_ids(customers: DataFrame) -> DataFrame:
    """The ``num_records`` of each id that has several; rows without an id count together."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count("*").alias("num_records"))
        .filter(F.col("num_records") > 1)
    )


def find_rows_with_duplicate_ids(customers: DataFrame) -> DataFrame:
    """All rows of the non-null :func:`repeated_ids`, by id and then sign-up date."""
    repeated = join_lookup(
        customers, find_duplicate_ids(customers), ["customer_id"], "left_semi"
    )
    # The last sort key lets the sort split an account that is rewritten very often.
    return repeated.orderBy("customer_id", "signup_date", source_order(customers))


def find_missing_emails(customers: DataFrame) -> DataFrame:
    """The rows without an email address."""
    return customers.filter(is_null_or_spaces("email"))


def find_invalid_phones(customers: DataFrame) -> DataFrame:
    """Id, name and phone of the rows whose phone is missing or contains an ASCII letter."""
    is_bad = is_null_or_spaces("phone") | F.col("phone").rlike("[A-Za-z]")
    return customers.filter(is_bad).select("customer_id", "full_name", "phone")


def find_orders_missing_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """The orders not in ``USD`` that find no quote, and others once for each quote without a number."""
    foreign = orders.select(
        "order_id", "order_date", "currency", "total_amount"
    ).filter(F.col("currency") != USD)
    quoted = rates.select(
        "currency", F.col("rate_date").alias("order_date"), "rate_to_usd"
    )
    matched = join_lookup(foreign, quoted, ["currency", "order_date"], "left")
    return matched.filter(~is_number("rate_to_usd")).drop("rate_to_usd")


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """``num_orders`` per spelling of the status, most frequent first."""
    return (
        orders.groupBy("status")
        .agg(F.count("*").alias("num_orders"))
        .orderBy(F.desc("num_orders"), "status")
    )


def compute_rate_coverage(rates: DataFrame) -> DataFrame:
    """The first and last date, as text, and the number of quotes for each spelling of a currency."""
    return rates.groupBy("currency").agg(
        F.min("rate_date").alias("earliest_rate_date"),
        F.max("rate_date").alias("latest_rate_date"),
        F.count("*").alias("num_days"),
    )


def run_quality_checks(
    customers: DataFrame, orders: DataFrame, rates: DataFrame
) -> dict[str, DataFrame]:
    """The findings of all eleven checks, by name. The four that list whole orders share one scan."""
    faults = {
        "dq_nonpositive_amounts": has_nonpositive_amount(),
        "dq_missing_currency": is_null_or_spaces("currency"),
        "dq_missing_order_dates": is_null_or_spaces("order_date"),
        "dq_orphan_orders": F.col("_om_orphan"),
    }
    marked = flag_unmatched_rows(orders, customers, "customer_id", "_om_orphan")
    faulty = materialize(marked.filter(F.greatest(*faults.values())))
    return {
        "dq_duplicate_customer_ids": find_duplicate_ids(customers),
        "dq_duplicate_customer_rows": find_rows_with_duplicate_ids(customers),
        "dq_missing_emails": find_missing_emails(customers),
        "dq_bad_phones": find_invalid_phones(customers),
        **{
            name: faulty.filter(has_fault).drop("_om_orphan")
            for name, has_fault in faults.items()
        },
        "dq_unrated_orders": find_orders_missing_rates(orders, rates),
        "dq_status_counts": count_orders_by_status(orders),
        "dq_rate_coverage": compute_rate_coverage(rates),
    }
