"""Cube aggregation over three dimensions with an exact distinct count of members.

Spark would expand every row into eight grouping sets and shuffle all the copies by member. Instead,
each row is flagged with the grouping sets in which it is its member's first row. These flags are
additive, so the cube runs over one pre-aggregated row per combination of dimension values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import repartition_by_row_count

Dimensions = tuple[str, str, str]


def _first_row_flags(member_column: str, dimensions: Dimensions) -> list[Column]:
    """Return one flag per ``grouping_id`` that marks each member's first row in its group."""
    bits = {
        dimension: 1 << position
        for position, dimension in enumerate(reversed(dimensions))
    }
    flags = {0: F.lit(True)}
    # Every subset of three dimensions is a prefix of one of their three rotations.
    for offset in range(len(dimensions)):
        rotation = dimensions[offset:] + dimensions[:offset]
        window = Window.partitionBy(member_column).orderBy(*rotation)
        grouping_id, is_first = sum(bits.values()), F.lit(False)
        for column in (member_column, *rotation[:-1]):
            grouping_id -= bits.get(column, 0)
            is_first |= ~F.equal_null(column, F.lag(column).over(window))
            flags.setdefault(grouping_id, is_first)
    return [
        F.isnotnull(member_column) & flags[grouping_id] for grouping_id in sorted(flags)
    ]


def cube_with_distinct_count(
    df: DataFrame, member_column: str, dimensions: Dimensions
) -> DataFrame:
    """Compute the cube of a table with one row per member and combination of dimension values.

    All other columns are summed. ``members`` counts the distinct non-null members, and
    ``by_<dimension>`` indicates whether a row is grouped by that dimension. The input is materialized
    eagerly, and its row count determines the number of sort tasks.
    """
    df = repartition_by_row_count(df, member_column)
    sums = [
        F.sum(name).alias(name)
        for name in df.columns
        if name not in (member_column, *dimensions)
    ]
    flags = {
        f"_first_{grouping_id}": flag
        for grouping_id, flag in enumerate(_first_row_flags(member_column, dimensions))
    }
    pre_aggregated = (
        df.withColumns(flags)
        .groupBy(*dimensions)
        .agg(*sums, *(F.count_if(flag).alias(flag) for flag in flags))
    )
    return pre_aggregated.cube(*dimensions).agg(
        *(
            (F.grouping(dimension) == 0).alias(f"by_{dimension}")
            for dimension in dimensions
        ),
        *sums,
        F.array(*map(F.sum, flags))[F.grouping_id().cast("int")].alias("members"),
    )
