"""Star schema operators: an SCD Type 2 customer dimension and point-in-time key lookups for facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import real_date
from ordermill.operators.joins import join_lookup
from ordermill.operators.ranking import cumulative_window, whole
from ordermill.sources.literals import create_small_dataframe

# Surrogate key of the unknown member, used for customers with no version in the dimension.
UNKNOWN_KEY = 0

_VERSION_BITS = 24


def build_customer_dimension(history: DataFrame) -> DataFrame:
    """Assign each customer version a positive surrogate ``customer_key`` and add the all-null unknown member.

    A key is a 39-bit prefix of the id's hash followed by the row number within that prefix. A hash alone
    would collide across billions of rows, and a global row number would shift with every new customer.
    """
    hash_prefix = F.shiftrightunsigned(F.xxhash64("customer_id"), _VERSION_BITS + 1)
    row_number = F.row_number().over(
        Window.partitionBy(hash_prefix).orderBy("customer_id", "version")
    )
    keyed_history = history.select(
        (F.shiftleft(hash_prefix, _VERSION_BITS) + row_number).alias("customer_key"),
        "*",
    )
    unknown_member = create_small_dataframe(
        history.sparkSession, [(UNKNOWN_KEY,)], "customer_key bigint"
    )
    return keyed_history.unionByName(unknown_member, allowMissingColumns=True)


def link_facts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each fact's ``customer_key`` as of its order date, and a ``link_type`` describing the match.

    The type is ``in_period`` for the version valid on that date, ``early`` for the first version if the
    order precedes it, ``undated`` for the latest version if the order has no valid date, or else ``unknown``.

    Versions are resolved once per customer and day, so window size is bounded by the number of days. A
    range join would instead compare every order of a high-volume account with every one of its versions.
    """
    dated_facts = facts.withColumn("_om_day", real_date("order_date"))
    order_days = dated_facts.select("customer_id", "_om_day").distinct()
    version_starts = dimension.select(
        "customer_id", F.col("valid_from").alias("_om_day"), "customer_key"
    )
    events = version_starts.unionByName(order_days, allowMissingColumns=True).filter(
        F.isnotnull("customer_id")
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("_om_day"), F.isnull("customer_key")
    )
    as_of_key = F.last("customer_key", ignorenulls=True).over(
        cumulative_window(customer_window)
    )
    first_key = F.first("customer_key", ignorenulls=True).over(whole(customer_window))
    link_type = (
        F.when(F.isnull("_om_day"), "undated")
        .when(as_of_key.isNull(), "early")
        .otherwise("in_period")
    )
    key_lookup = (
        events.withColumns(
            {"_om_key": F.coalesce(as_of_key, first_key), "_om_link": link_type}
        )
        .filter(F.isnull("customer_key") & F.isnotnull("_om_key"))
        .drop("customer_key")
    )
    return (
        join_lookup(
            dated_facts,
            key_lookup,
            ["customer_id", "_om_day"],
            "left",
            match_nulls=True,
        )
        .withColumn("customer_key", F.coalesce("_om_key", F.lit(UNKNOWN_KEY)))
        .withColumn("link_type", F.coalesce("_om_link", F.lit("unknown")))
        .drop("_om_day", "_om_key", "_om_link")
    )


def find_key_violations(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return (customer_key, members) for keys in either table that are null or lack exactly one dimension row."""
    keys = dimension.select("customer_key", F.lit(1).alias("members")).union(
        facts.select("customer_key", F.lit(0))
    )
    member_counts = keys.groupBy("customer_key").agg(F.sum("members").alias("members"))
    return member_counts.filter(F.isnull("customer_key") | (F.col("members") != 1))
