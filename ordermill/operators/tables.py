"""Unions and row counts across multiple named tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables by column name, prepending the table name as ``name_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(name_col), "*") for name, df in tables.items()
    ]
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per table with its name and row count."""
    return union_tables(
        {name: df.agg(F.count("*").alias(count_col)) for name, df in tables.items()},
        name_col,
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Collect the row count of each table in a single job.

    For stored Parquet tables this reads only file footers. Unlike metrics observed during a write,
    the counts stay exact when Spark retries a stage after losing an executor.
    """
    return dict(count_table_rows(tables, "name", "size").collect())
