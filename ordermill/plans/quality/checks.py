"""Eleven data quality checks on the raw tables, and the job that runs them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import is_null_or_spaces
from ordermill.operators import quality
from ordermill.operators.joins import find_unmatched_rows
from ordermill.operators.tables import count_table_rows
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import EXTRACT_TABLES
from ordermill.warehouse import open_warehouse


def data_quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all checks, publish each result as a table named after its check, and return the row counts.

    Data quality issues never fail the job. All tables are published together, so they describe the same run.
    """
    check_results = quality.run_quality_checks(
        *(read_table(spark, source, table) for table in EXTRACT_TABLES)
    )
    return count_table_rows(
        open_warehouse(spark, target).publish_all(check_results),
        "check_name",
        "result_rows",
    )


def dq_duplicate_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows for each duplicate customer id, treating null ids as one group."""
    return quality.find_duplicate_ids(read_table(spark, source, "raw_customers"))


def dq_duplicate_customer_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return all rows with a duplicate customer id, sorted by id and then sign-up date."""
    return quality.find_rows_with_duplicate_ids(
        read_table(spark, source, "raw_customers")
    )


def dq_missing_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return customer rows without an email address."""
    return quality.find_missing_emails(read_table(spark, source, "raw_customers"))


def dq_bad_phones(spark: SparkSession, source: str) -> DataFrame:
    """Return customer rows whose phone number is missing or contains an ASCII letter."""
    return quality.find_invalid_phones(read_table(spark, source, "raw_customers"))


def dq_nonpositive_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose amount is zero or negative."""
    return read_table(spark, source, "raw_orders").filter(
        quality.has_nonpositive_amount()
    )


def dq_missing_currency(spark: SparkSession, source: str) -> DataFrame:
    """Return orders without a currency, which the cleaning step treats as USD."""
    return read_table(spark, source, "raw_orders").filter(is_null_or_spaces("currency"))


def dq_missing_order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return orders without a date, which cannot be matched to an exchange rate."""
    return read_table(spark, source, "raw_orders").filter(
        is_null_or_spaces("order_date")
    )


def dq_orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose customer id is null or has no matching customer."""
    customers = read_table(spark, source, "raw_customers")
    return find_unmatched_rows(
        read_table(spark, source, "raw_orders"), customers, "customer_id"
    )


def dq_unrated_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return non-USD orders with no matching exchange rate, or with a null or NaN rate."""
    return quality.find_orders_missing_rates(
        read_table(spark, source, "raw_orders"),
        read_table(spark, source, "exchange_rates"),
    )


def dq_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per raw status value, most frequent first."""
    return quality.count_orders_by_status(read_table(spark, source, "raw_orders"))


def dq_rate_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the min and max date, as strings, and the quote count for each raw currency value."""
    return quality.compute_rate_coverage(read_table(spark, source, "exchange_rates"))
