"""Access to the cleaned customer and order tables that most jobs use as input.

Jobs that need only these tables accept either kind of source: raw tables, which are cleaned on the
fly, or a warehouse populated by a refresh, whose tables are read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.customers import clean_customers
from ordermill.operators.lifetime_value import compute_lifetime_values
from ordermill.operators.orders import clean_orders
from ordermill.sources.raw import CATALOG, read_table
from ordermill.warehouse import Snapshot, UpsertKey, Warehouse

DIM_CUSTOMERS = "dim_customers"
FCT_ORDERS = "fct_orders"

_UPSERT_KEYS = {
    DIM_CUSTOMERS: UpsertKey("customer_id", unique=True),
    FCT_ORDERS: UpsertKey("order_id"),
}


def get_snapshot(spark: SparkSession, source: str) -> Snapshot:
    """Return a snapshot of the published tables at ``source``, which is empty for a non-warehouse source."""
    return Warehouse(spark, source).snapshot(0 if source.startswith(CATALOG) else None)


def _build_cleaned_table(
    spark: SparkSession, source: str, table_name: str
) -> DataFrame:
    if table_name == DIM_CUSTOMERS:
        return clean_customers(read_table(spark, source, "raw_customers"))
    return clean_orders(
        read_table(spark, source, "raw_orders"),
        read_table(spark, source, "exchange_rates"),
    )


def read_cleaned(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read the named cleaned tables from ``source``. Warehouse tables all come from the same snapshot."""
    snapshot = get_snapshot(spark, source)
    return [
        (
            snapshot.read(name)
            if name in snapshot
            else _build_cleaned_table(spark, source, name)
        )
        for name in names
    ]


def read_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the customer dimension from ``source``."""
    return read_cleaned(spark, source, DIM_CUSTOMERS)[0]


def read_facts(spark: SparkSession, source: str) -> DataFrame:
    """Read the order fact table from ``source``."""
    return read_cleaned(spark, source, FCT_ORDERS)[0]


def read_customers_and_facts(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the customer dimension and the order fact table from ``source``."""
    return read_cleaned(spark, source, DIM_CUSTOMERS, FCT_ORDERS)


def read_lifetime_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the unsorted customer lifetime value report for ``source``."""
    return compute_lifetime_values(*read_customers_and_facts(spark, source))


def load_missing_tables(
    warehouse: Warehouse, source: str, *names: str, for_upserts: bool = False
) -> Snapshot:
    """Load any named cleaned tables that are missing from the warehouse and return its latest snapshot.

    ``for_upserts`` writes them in the layout that merges require, avoiding a rewrite on the first merge.
    """
    transaction = warehouse.begin()
    missing = [name for name in names if name not in transaction.before]
    if not missing:
        return transaction.before
    tables = dict(
        zip(missing, read_cleaned(warehouse.spark, source, *missing), strict=True)
    )
    transaction.replace_all(tables, _UPSERT_KEYS if for_upserts else None)
    return transaction.commit()
