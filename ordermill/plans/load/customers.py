"""Jobs that clean raw customer data, end to end or one step at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.contacts import (
    EMAIL_PLACEHOLDER,
    fill_missing_email,
    standardize_phone,
    normalize_email,
)
from ordermill.operators import customers
from ordermill.operators.tables import count_rows
from ordermill.plans.cleaned import DIM_CUSTOMERS
from ordermill.sources.raw import read_table
from ordermill.warehouse import open_warehouse

log = logging.getLogger(__name__)


def clean_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    placeholder: str = EMAIL_PLACEHOLDER,
) -> DataFrame:
    """Overwrite ``dim_customers`` with the latest record per customer, standardizing phone and email.

    Records are ordered by sign-up date, with missing or invalid dates treated as the latest. Ties go
    to the last row in source order. Columns without a cleaning rule pass through unchanged.
    """
    raw = read_table(spark, source, "raw_customers")
    published = open_warehouse(spark, target).publish(
        DIM_CUSTOMERS, customers.clean_customers(raw, placeholder)
    )
    log.info(
        "Cleaned customers: %(raw)d rows in, %(clean)d rows out",
        count_rows({"raw": raw, "clean": published}),
    )
    return published


def deduplicate_customers(
    spark: SparkSession, source: str, undated_wins: bool = True
) -> DataFrame:
    """Deduplicate the raw records to one per customer, without cleaning any values."""
    return customers.deduplicate_customers(
        read_table(spark, source, "raw_customers"), undated_wins
    )


def deduplicate_customers_dated_first(spark: SparkSession, source: str) -> DataFrame:
    """Keep each customer's most recently dated record and flag where the dimension selects a different one.

    The dimension gives records with invalid dates precedence over dated ones. This shows which customers
    would be affected by reversing that rule. Values are not cleaned.
    """
    return customers.dedup_preferring_dated(read_table(spark, source, "raw_customers"))


def standardize_contacts(
    spark: SparkSession, source: str, placeholder: str = "missing@shop.invalid"
) -> DataFrame:
    """Standardize the phone and email of every raw customer record and flag emails filled with the placeholder."""
    raw = read_table(spark, source, "raw_customers")
    return raw.select(
        *(name for name in ("row_seq", "customer_id") if name in raw.columns),
        standardize_phone().alias("phone"),
        fill_missing_email("email", placeholder).alias("email"),
        normalize_email().isNull().alias("email_filled"),
    )


def customer_golden_record(spark: SparkSession, source: str) -> DataFrame:
    """Merge each customer's records into a golden record with the earliest sign-up date.

    The dimension loses emails and phones that appear only in older records. Here each field comes from
    the latest record in which it is populated, and stays null if there is none.
    """
    return customers.build_golden_records(read_table(spark, source, "raw_customers"))


def customer_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``customer_history`` with each customer's versions and validity intervals (SCD Type 2).

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current version. Records
    without an id or a valid date cannot be versioned and are excluded.
    """
    history = customers.build_version_history(
        read_table(spark, source, "raw_customers")
    )
    return open_warehouse(spark, target).publish("customer_history", history)
