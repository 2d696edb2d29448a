"""Data profiling jobs for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.contacts import phone_shape
from ordermill.functions.money import safe_divide
from ordermill.operators.profiling import profile_columns
from ordermill.operators.tables import union_tables
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import EXTRACT_TABLES


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact null, blank and distinct counts for every column of the extract.

    NaN is treated as null. ``num_blank`` and ``max_length`` are null for non-string columns.
    """
    return union_tables(
        {
            table: profile_columns(read_table(spark, source, table))
            for table in EXTRACT_TABLES
        },
        "table_name",
    )


def phone_format_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and distinct customers per phone number format, such as ``+9 (999) 999-A``."""
    customers = read_table(spark, source, "raw_customers")
    total_rows = customers.agg(F.count("*")).scalar()
    return (
        customers.groupBy(phone_shape().alias("shape"))
        .agg(
            F.count("*").alias("num_records"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
        .withColumn("share", safe_divide("num_records", total_rows))
    )
