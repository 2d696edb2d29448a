"""Ingest store export files into typed tables and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.exports import (
    get_accepted_lines,
    parse_customer_lines,
    parse_order_lines,
    get_rejected_lines,
)
from ordermill.operators.joins import fits_broadcast, join_lookup, filter_by_keys
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import CUSTOMER_EXPORT_SCHEMA, ORDER_EXPORT_SCHEMA
from ordermill.sources.scratch import materialize
from ordermill.warehouse import Warehouse, open_warehouse

# Lines compress well, so without repartitioning Spark would run a small delivery's expensive parsing in one task.
SMALL_DELIVERY_TASKS = 8


def _ingest(
    warehouse: Warehouse,
    table: str,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally append new lines and return all accepted and rejected lines loaded so far.

    ``<table>_files`` stores a count and checksum of each file's line ids and is committed together
    with the rows. Only files whose count or checksum changed are anti-joined against the stored lines.
    """
    txn = warehouse.begin()
    join_keys = ["file_name", "line_id"]
    file_aggs = F.count("*").alias("num_lines"), F.bit_xor(F.xxhash64("line_id")).alias(
        "checksum"
    )
    manifest = txn.replace(f"{table}_files", lines.groupBy("file_name").agg(*file_aggs))
    new_lines = lines
    if table in txn.before:
        changed_files = manifest.subtract(
            txn.before.read(f"{table}_files", like=manifest.schema)
        )
        changed_files = materialize(changed_files.select("file_name"))
        accepted, rejected = (
            txn.before.read(name, keys=changed_files).select(join_keys)
            for name in (table, f"{table}_rejected")
        )
        new_lines = join_lookup(
            filter_by_keys(lines, changed_files),
            accepted.union(rejected),
            join_keys,
            "left_anti",
            match_nulls=True,
        )
    parsed = parse(
        new_lines.repartition(SMALL_DELIVERY_TASKS)
        if fits_broadcast(lines)
        else new_lines
    )

    txn.append(table, get_accepted_lines(parsed))
    txn.append(f"{table}_rejected", get_rejected_lines(parsed))
    snapshot = txn.commit()
    return snapshot.read(table).unionByName(
        snapshot.read(f"{table}_rejected"), allowMissingColumns=True
    )


def ingest_order_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV order exports into ``exported_orders``, and malformed lines into ``exported_orders_rejected``.

    Only the format is validated: six fields, numeric ids and a plain decimal amount. Dates, currencies
    and non-positive amounts are handled during cleaning. Returns one row per accepted or rejected line.
    """
    lines = read_table(spark, source, "order_export_lines")
    loaded = _ingest(
        open_warehouse(spark, target), "exported_orders", lines, parse_order_lines
    )
    return loaded.select(
        "line_id", "file_name", *ORDER_EXPORT_SCHEMA.names, "reject_reason"
    )


def ingest_customer_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load JSON customer exports into ``exported_customers``, and malformed lines into ``exported_customers_rejected``.

    Stores add JSON fields over time (schema drift). The table keeps their values in the ``extra_values`` map.
    The result has one row per accepted or rejected line and lists the added field names in ``extra_fields``.
    """
    lines = read_table(spark, source, "customer_export_lines")
    loaded = _ingest(
        open_warehouse(spark, target), "exported_customers", lines, parse_customer_lines
    )
    extra_fields = F.array_join(F.array_sort(F.map_keys("extra_values")), ",").alias(
        "extra_fields"
    )
    return loaded.select(
        "line_id",
        "file_name",
        *CUSTOMER_EXPORT_SCHEMA.names,
        extra_fields,
        "reject_reason",
    )
