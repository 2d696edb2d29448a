"""Star schema that links each order to the customer version in effect on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.customers import build_version_history
from ordermill.operators.joins import join_lookup
from ordermill.operators.star import (
    find_key_violations,
    build_customer_dimension,
    link_facts,
)
from ordermill.plans.cleaned import read_facts
from ordermill.sources.raw import read_table
from ordermill.sources.scratch import Workspace
from ordermill.warehouse import open_warehouse

STAR_CUSTOMERS = "star_customers"
STAR_ORDERS = "star_orders"


def build_order_star(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build ``star_customers`` and ``star_orders``, and return orders with point-in-time customer attributes.

    The SCD Type 2 dimension holds every customer version, plus one member for all unknown customers. Both
    tables are published together, and only if each order's key matches exactly one dimension row.
    Surrogate keys are deterministic for a given input.
    """
    history = build_version_history(read_table(spark, source, "raw_customers"))
    facts = read_facts(spark, source)
    txn = open_warehouse(spark, target).begin()
    with Workspace():
        dimension = txn.replace(STAR_CUSTOMERS, build_customer_dimension(history))
        orders = txn.replace(STAR_ORDERS, link_facts(facts, dimension))
    if violation := find_key_violations(orders, dimension).first():
        raise ValueError(
            f"The customer key {violation.customer_key} names {violation.members} rows of the dimension"
        )
    txn.commit()
    return join_lookup(
        orders.select(
            "order_id",
            "customer_id",
            "order_date",
            "usd_amount",
            "customer_key",
            "link_type",
        ),
        dimension.select("customer_key", "version", "full_name", "email", "phone"),
        ["customer_key"],
    )
