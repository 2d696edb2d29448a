"""Deduplicate and clean the stored versions of each customer account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.contacts import (
    EMAIL_PLACEHOLDER,
    fill_missing_email,
    standardize_phone,
    normalize_email,
)
from ordermill.functions.dates import real_date
from ordermill.functions.text import named, strip_to_null
from ordermill.operators.ranking import first_per_group

# Attribute columns of the customer dimension.
ATTRIBUTES = ("full_name", "email", "phone", "signup_date")


def source_order(customers: DataFrame) -> Column:
    """Return the sort key for source order. Without ``row_seq``, use row content so reruns are deterministic."""
    if "row_seq" in customers.columns:
        return F.col("row_seq")
    return F.to_json(F.struct(*map(named, customers.columns)))


def latest_signup_first(undated_wins: bool = True) -> Column:
    """Return a descending sort on sign-up date. By default a version without a valid date counts as the latest."""
    signup_date = real_date("signup_date")
    return (
        signup_date.desc_nulls_first()
        if undated_wins
        else signup_date.desc_nulls_last()
    )


def deduplicate_customers(customers: DataFrame, undated_wins: bool = True) -> DataFrame:
    """Return one unmodified row per ``customer_id``: the latest by sign-up date, then by source order.

    All rows with a null id are treated as one customer.
    """
    order_by = [latest_signup_first(undated_wins), source_order(customers).desc()]
    return first_per_group(customers, ["customer_id"], order_by)


def clean_contacts(
    customers: DataFrame, placeholder: str = EMAIL_PLACEHOLDER
) -> DataFrame:
    """Strip non-digits from phone numbers and fill missing emails. This is idempotent."""
    return customers.withColumns(
        {
            "phone": standardize_phone(),
            "email": fill_missing_email("email", placeholder),
        }
    )


def clean_customers(
    customers: DataFrame, placeholder: str = EMAIL_PLACEHOLDER
) -> DataFrame:
    """Build the customer dimension. Deduplication runs first, so missing emails are never filled from older rows."""
    return clean_contacts(deduplicate_customers(customers), placeholder)


def dedup_preferring_dated(customers: DataFrame) -> DataFrame:
    """Deduplicate customers, preferring rows with a valid date, and add ``differs_from_default``."""
    flagged = customers.withColumn("_om_dated", real_date("signup_date").isNotNull())
    order_by = [latest_signup_first(), source_order(customers).desc()]
    candidates = first_per_group(flagged, ["customer_id", "_om_dated"], order_by)
    # The two rules disagree exactly when a customer has both a dated and an undated candidate.
    has_both = F.count("*").over(Window.partitionBy("customer_id")) == 2
    return (
        candidates.withColumn("differs_from_default", has_both)
        .filter(F.col("_om_dated") | ~F.col("differs_from_default"))
        .drop("_om_dated")
    )


def build_golden_records(customers: DataFrame) -> DataFrame:
    """Build one record per id from the latest non-null value of each field; undated rows count as the oldest."""
    versions = customers.filter(F.isnotnull("customer_id")).select(
        "customer_id",
        strip_to_null("full_name").alias("full_name"),
        normalize_email().alias("email"),
        standardize_phone().alias("phone"),
        real_date("signup_date").alias("day"),
        source_order(customers).alias("position"),
    )
    latest_values = [
        F.max_by(field, F.when(F.isnotnull(field), F.struct("day", "position"))).alias(
            field
        )
        for field in ("full_name", "email", "phone")
    ]
    return versions.groupBy("customer_id").agg(
        *latest_values,
        F.min("day").alias("first_signup_date"),
        F.count("*").alias("num_records"),
    )


def build_version_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's cleaned name, email and phone.

    Only the last row per date is kept, so a customer's window is bounded by the number of distinct dates.
    """
    dated = customers.withColumn("valid_from", real_date("signup_date")).dropna(
        subset=["customer_id", "valid_from"]
    )
    daily = clean_contacts(
        first_per_group(
            dated, ["customer_id", "valid_from"], [source_order(customers).desc()]
        )
    )
    date_window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_values = F.struct("full_name", "email", "phone")
    is_unchanged = tracked_values.eqNullSafe(F.lag(tracked_values).over(date_window))
    version_starts = daily.withColumn("_om_repeats", is_unchanged).filter(
        ~F.col("_om_repeats")
    )
    return version_starts.select(
        "customer_id",
        F.row_number().over(date_window).alias("version"),
        "full_name",
        "email",
        "phone",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
    )
