"""Test helpers for building small DataFrames and comparing results with each other or with reference SQL."""

import math
from collections import Counter
from datetime import datetime, timezone
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ordermill.jobs import JOBS
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.schemas import SCHEMAS


class Stopped(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def create_raw_df(spark, table, records):
    """Create a DataFrame with a raw table's schema. Columns missing from a record are null."""
    schema = SCHEMAS[table]
    return create_small_dataframe(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def evaluate(spark, column_func, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", column_func("value")).collect())


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def to_multiset(data, *columns):
    """Return a Counter of the rows in a DataFrame or Arrow table, optionally projected to the given columns."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    column_values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return Counter(zip(*column_values, strict=True))


def run_sql(query, source):
    """Run a query against the source tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job_name):
    """Return a job's reference query, or None if its result cannot be expressed in SQL."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    try:
        return getattr(import_module(f"{package}.sql"), f"{job_name.upper()}_SQL", None)
    except ModuleNotFoundError:
        return None


def assert_matches_sql(df, query, source):
    """Assert that a DataFrame has the same columns and rows as the query result, ignoring row order.

    Floats are compared with a tolerance because engines may differ in the last digits of a quotient or product.
    """
    expected_table = run_sql(query, source)
    assert df.columns == expected_table.column_names
    actual = to_multiset(df)
    expected = to_multiset(expected_table)
    extra_rows, missing_rows = (
        sorted(diff.elements(), key=repr)
        for diff in (actual - expected, expected - actual)
    )
    assert extra_rows == [tuple(map(_approx_if_float, row)) for row in missing_rows]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-13, abs=0) if isinstance(value, float) else value


def get_physical_plan(df, capsys):
    """Return the DataFrame's formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
