"""Build small DataFrames from in-memory values: calendars, run summaries and empty tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting a Python worker."""
    schema = _as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _as_struct(schema)
    ]
    return spark.range(0).select(columns).limit(0)


def create_calendar(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(column_name)
    )


def inline_numbers(**columns: Iterable[float]) -> Column:
    """Return a generator column that explodes each row into one row per index of the equal-length numeric lists."""
    records = [
        dict(zip(columns, map(float, row), strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    # A JSON literal takes a single JVM call, whereas an array of structs would take several per number.
    fields = ", ".join(f"{name}: double" for name in columns)
    return F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>"))
