"""Read the raw tables with their declared types, preserving any extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.raw import read_table, retry_reads


def extract_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read every stored version of every customer account."""
    return retry_reads(lambda: read_table(spark, source, "raw_customers"))


def extract_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw orders."""
    return retry_reads(lambda: read_table(spark, source, "raw_orders"))


def extract_exchange_rates(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw daily exchange rates."""
    return retry_reads(lambda: read_table(spark, source, "exchange_rates"))
