"""Read the raw tables.

A source is either a folder containing ``<table>.parquet`` or ``<table>.csv`` (a file or a folder of
files), or ``catalog:<database>`` for tables and views in the Spark catalog. ``catalog:`` alone resolves
temporary views, so any DataFrame, such as a JDBC read, can be registered as a source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from ordermill.functions.text import named
from ordermill.sources import files
from ordermill.sources.csv_files import read_csv_as_text
from ordermill.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SOURCE_COLUMN_NAMES,
    VIEW_PREFIX,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

CATALOG = "catalog:"
# Prefix reserved for internal helper columns, so they cannot collide with source columns.
RESERVED_PREFIX = "_om_"
READ_RETRIES = 2
RETRY_DELAY_SECONDS = 5

# Source types that may be cast to each declared type. For example, a floating-point phone number
# is rejected because casting it to a string would add digits.
_WHOLE = {"byte", "short", "integer", "long"}
_ACCEPTED = {
    "long": _WHOLE,
    "double": _WHOLE | {"float", "decimal"},
    "string": _WHOLE | {"date", "varchar", "char"},
}


class SchemaMismatchError(ValueError):
    """A source column is missing, cannot be safely cast to its declared type, or has a reserved name."""


class SourceReadError(OSError):
    """A source exists but could not be read. A retry may succeed."""


def resolve_table(spark: SparkSession, source: str, table: str) -> str:
    """Return the path or catalog name of a table. Raises ``FileNotFoundError`` if it is not in the source."""
    if source.startswith(CATALOG):
        for relation in (table, VIEW_PREFIX + table):
            name = ".".join(filter(None, [source.removeprefix(CATALOG), relation]))
            if spark.catalog.tableExists(name):
                return name
    else:
        for path in (f"{source}/{table}.parquet", f"{source}/{table}.csv"):
            if files.exists(spark, path):
                return path
    raise FileNotFoundError(f"Source table {table} not found in {source}")


def _check_type(table: str, column: str, actual: DataType, expected: DataType) -> None:
    if actual.typeName() not in {
        expected.typeName(),
        "void",
        *_ACCEPTED.get(expected.typeName(), ()),
    }:
        raise SchemaMismatchError(
            f"{table}.{column} is {actual.simpleString()}, not {expected.simpleString()}"
        )


def _conform_to_schema(df: DataFrame, table: str, untyped: bool) -> DataFrame:
    """Rename and cast columns to match the declared schema, leaving extra columns unchanged."""
    schema = SCHEMAS[table]
    actual_types = {field.name: field.dataType for field in df.schema}
    for name, source_name in SOURCE_COLUMN_NAMES.items():
        if (
            name in schema.names
            and name not in actual_types
            and source_name in actual_types
        ):
            df, actual_types[name] = (
                df.withColumnRenamed(source_name, name),
                actual_types[source_name],
            )
    missing = set(schema.names) - OPTIONAL_COLUMNS - set(actual_types)
    if missing:
        raise SchemaMismatchError(f"{table} lacks the columns {sorted(missing)}")
    if reserved := [
        name for name in actual_types if name.lower().startswith(RESERVED_PREFIX)
    ]:
        raise SchemaMismatchError(
            f"{table} has the columns {reserved}, but {RESERVED_PREFIX} is reserved"
        )
    fields_to_cast = [
        field
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    if not untyped:
        for field in fields_to_cast:
            _check_type(table, field.name, actual_types[field.name], field.dataType)
    return df.withColumns(
        {field.name: named(field.name).cast(field.dataType) for field in fields_to_cast}
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, keeping extra columns found in any of its files."""
    try:
        location = resolve_table(spark, source, table)
        if source.startswith(CATALOG):
            return _conform_to_schema(spark.table(location), table, untyped=False)
        if location.endswith(".csv"):
            return _conform_to_schema(
                read_csv_as_text(spark, location), table, untyped=True
            )
        return _conform_to_schema(
            spark.read.parquet(location, mergeSchema=True), table, untyped=False
        )
    except (PySparkException, Py4JJavaError) as error:
        raise SourceReadError(f"Cannot read {table} from {source}") from error


def is_read_failure(error: Exception) -> bool:
    """Return whether a table could not be opened, or a file was still unreadable after Spark's task retries."""
    return isinstance(error, SourceReadError) or "FAILED_READ_FILE" in str(error)


def retry_reads(action: Callable[[], T]) -> T:
    """Run an action, retrying with a fixed delay if a source read fails."""
    for _ in range(READ_RETRIES):
        try:
            return action()
        except Exception as error:
            if not is_read_failure(error):
                raise
            log.warning(
                "A source read failed; trying again in %d seconds",
                RETRY_DELAY_SECONDS,
                exc_info=True,
            )
            sleep(RETRY_DELAY_SECONDS)
    return action()
