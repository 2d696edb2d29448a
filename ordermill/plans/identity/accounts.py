"""Detection of duplicate accounts with different ids, and lifetime value per resolved identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import exact_sum
from ordermill.operators.identity import (
    MAX_ACCOUNTS_PER_CONTACT,
    find_similar_names,
    with_cluster_id,
)
from ordermill.operators.joins import join_lookup
from ordermill.plans.cleaned import read_customers, read_lifetime_values
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import materialize


def customer_identity_clusters(
    spark: SparkSession, source: str, max_holders: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Cluster accounts into connected components linked by a shared email or phone.

    People who sign up again often reuse one of the two. Historical account versions are included.
    Contacts shared by more than ``max_holders`` accounts are ignored as placeholders. The cluster id
    is the smallest customer id in the cluster.
    """
    customers = read_table(spark, source, "raw_customers")
    accounts = materialize(
        with_cluster_id(
            customers.select("customer_id").dropna().distinct(), customers, max_holders
        )
    )
    return join_lookup(
        accounts,
        accounts.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        ["cluster_id"],
    )


def clv_by_identity(
    spark: SparkSession, source: str, max_holders: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Report lifetime value per identity cluster, so a person's value is not split across accounts.

    ``main_customer_id`` is the most valuable account, and ``first_cohort`` is the earliest sign-up month.
    """
    accounts = read_lifetime_values(spark, source).filter(F.isnotnull("customer_id"))
    return (
        with_cluster_id(
            accounts, read_table(spark, source, "raw_customers"), max_holders
        )
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("num_accounts"),
            F.sum("total_orders_placed").alias("total_orders_placed"),
            exact_sum("lifetime_value_usd").cast("double").alias("lifetime_value_usd"),
            F.min("customer_cohort").alias("first_cohort"),
            F.min_by(
                "customer_id", F.struct(-F.col("lifetime_value_usd"), "customer_id")
            ).alias("main_customer_id"),
        )
    )


def similar_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """List every pair of accounts whose names are identical or within edit distance 2.

    Case and surrounding whitespace are ignored, and names under eight characters are skipped. There are
    no false negatives, but the pairs are only match candidates, since different people can share a name.
    """
    return find_similar_names(read_customers(spark, source))
