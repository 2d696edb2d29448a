"""SQL access to stored tables, and table maintenance for read performance."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import quote_identifier
from ordermill.operators.changes import DELETED_COLUMN
from ordermill.operators.tables import count_table_rows
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS, get_snapshot
from ordermill.sources import files
from ordermill.sources.buckets import UNBUCKETED_COLUMN
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.raw import read_table
from ordermill.sources.schemas import SCHEMAS
from ordermill.warehouse import Snapshot, Warehouse

_MAIN_TABLES = (DIM_CUSTOMERS, FCT_ORDERS)


def register_views(spark: SparkSession, source: str) -> list[str]:
    """Register the raw or published tables at ``source`` as temporary views and return their names."""
    snapshot = get_snapshot(spark, source)
    tables = {name: snapshot.read(name) for name in snapshot.tables}
    for name in SCHEMAS:
        with suppress(FileNotFoundError):
            tables[name] = read_table(spark, source, name)
    if not tables:
        raise FileNotFoundError(f"No tables found in {source}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables of a source or a warehouse."""
    register_views(spark, source)
    return spark.sql(statement)


def _compact_tables(warehouse: Warehouse, tables: Sequence[str]) -> Snapshot:
    transaction = warehouse.begin()
    uncompacted = [
        name for name in tables if not transaction.before.table(name).is_compact
    ]
    for name in uncompacted:
        transaction.compact(name)
    return transaction.commit() if uncompacted else transaction.before


def compact_tables(
    spark: SparkSession, warehouse: str, tables: Sequence[str] = _MAIN_TABLES
) -> DataFrame:
    """Compact tables modified by merges into one folder each and return row counts.

    Uncompacted tables incur a merge-on-read join. Run this once before a batch of reports.
    """
    snapshot = _compact_tables(Warehouse(spark, warehouse), tables)
    return count_table_rows(
        {name: snapshot.read(name) for name in tables}, "table_name", "num_rows"
    )


def publish_to_catalog(
    spark: SparkSession,
    warehouse: str,
    database: str,
    tables: Sequence[str] = _MAIN_TABLES,
) -> DataFrame:
    """Publish the current table versions as catalog views for BI tools and other SQL clients.

    Tables written by a refresh are not copied; tables modified since then are compacted first.
    The views stay pinned to that version until this job runs again. Returns each view with its folder.
    """
    snapshot = _compact_tables(Warehouse(spark, warehouse), tables)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    views = []
    for name in tables:
        path = f"{snapshot.warehouse.root}/{snapshot.table(name).folders[0]}"
        files.unregister_owned_folder(path)
        folder = files.qualify_path(spark, path)
        query = f"SELECT * FROM parquet.{quote_identifier(folder)}"
        if snapshot.table(name).buckets:
            query = f"SELECT * EXCEPT ({UNBUCKETED_COLUMN}) FROM ({query})"
        if DELETED_COLUMN in snapshot.read(name, with_deleted=True).columns:
            query = f"SELECT * EXCEPT ({DELETED_COLUMN}) FROM ({query}) WHERE {DELETED_COLUMN} IS NOT TRUE"
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(name)} AS {query}"
        )
        views.append((f"{database}.{name}", folder))
    return create_small_dataframe(spark, views, "view string, folder string")


def unused_folders(
    spark: SparkSession, warehouse: str, keep_versions: int = 1
) -> DataFrame:
    """List warehouse folders that are not referenced by the latest versions and can be deleted.

    Run this only when no job is writing to the warehouse.
    """
    folders = Warehouse(spark, warehouse).unused_folders(keep_versions)
    return create_small_dataframe(
        spark, [(folder,) for folder in folders], "folder string"
    )
