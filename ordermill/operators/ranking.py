"""Top-N selection and ranking that avoid sorting an entire table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ordermill.operators.joins import join_lookup
from ordermill.sources.scratch import materialize

# Each log-scale bucket has a relative width of 0.4%, so amounts up to a trillion fit in about 7000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window over the entire partition, so totals and running aggregates share one sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark applies the limit within each partition before the shuffle, so a
    skewed group is already reduced when it reaches its task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. Null keys form one group."""
    return top_n_per_group(df, by, order_by, 1, "_om_position").drop("_om_position")


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the lag of the non-null ``value`` within each key. It is null for a key's first row.

    Rows are range-partitioned evenly, so a hot key spans many partitions. Each is sorted independently,
    and only boundary rows are combined across partitions. ``order_by`` must have no ties within a key.
    """
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_om_range", F.spark_partition_id()
    )
    range_window = Window.partitionBy(key, "_om_range").orderBy(*order_by)
    lagged = partitioned.withColumns(
        {
            "previous": F.lag(value).over(range_window),
            "_om_next": F.lead("_om_range").over(range_window),
        }
    )
    is_interior = F.isnotnull("previous") & F.isnotnull("_om_next")
    boundary_window = Window.partitionBy(
        key, F.when(is_interior, F.col("_om_range"))
    ).orderBy(*order_by)
    previous = F.coalesce("previous", F.lag(value).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_om_range", "_om_next")


def compute_value_positions(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact sort position of each distinct non-null numeric value within its group.

    The result contains ``by``, ``value_col``, ``ties`` (rows with that value), ``below`` (rows with a
    smaller value), ``total``, and the ``also`` aggregates over the tied rows. Rows are first counted by
    value. The distinct values are then split into narrow buckets that are sorted in parallel, so only a
    group's bucket counts go to a single task. ``weight`` optionally names a column of frequency weights.
    """
    numeric_value = F.col(value_col).cast("double")
    bucket = F.signum(numeric_value) * F.rint(
        F.log1p(F.abs(numeric_value)) * BUCKETS_PER_LOG_UNIT
    )
    tie_count = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(tie_count.alias("ties"), *also)
    )
    counts = materialize(counts.withColumn("band", bucket))

    group_window = Window.partitionBy(*by).orderBy("band")
    bucket_offsets = (
        counts.groupBy(*by, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *by,
            "band",
            (F.sum("size").over(cumulative_window(group_window)) - F.col("size")).alias(
                "ties"
            ),
            F.sum("size").over(whole(group_window)).alias("total"),
        )
    )
    # Each bucket starts with a null-valued sentinel row that holds the row count of all lower buckets.
    bucket_window = cumulative_window(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    return (
        counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "below": F.sum("ties").over(bucket_window) - F.col("ties"),
                "total": F.max("total").over(bucket_window),
            }
        )
        .filter(F.isnotnull(value_col))
        .drop("band")
    )


def covers_position(position: Column) -> Column:
    """Return whether a :func:`compute_value_positions` row holds the value at the 1-based ``position``."""
    return (F.col("below") < position) & (position <= F.col("below") + F.col("ties"))


def rows_above() -> Column:
    """Return the number of rows with a greater value, for the output of :func:`compute_value_positions`."""
    return F.col("total") - F.col("below") - F.col("ties")


def with_ranks(df: DataFrame, **rank_specs: str) -> DataFrame:
    """Add a descending SQL ``RANK`` for each ``rank_col=value_col`` keyword. ``df`` should be materialized."""
    unpivoted = df.unpivot([], list(rank_specs.values()), "column", "value")
    ranks = compute_value_positions(unpivoted, "value", by=["column"]).select(
        "column", "value", (rows_above() + 1).alias("rank")
    )
    ranks = materialize(ranks)
    for rank_col, value_col in rank_specs.items():
        rank_lookup = (
            ranks.filter(F.col("column") == value_col)
            .drop("column")
            .toDF(value_col, rank_col)
        )
        df = join_lookup(df, rank_lookup, [value_col], "left")
    return df
