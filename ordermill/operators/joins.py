"""Join large tables to lookup tables when the join key may be heavily skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize

# Maximum number of sketches merged per task, about 70 MB.
SKETCHES_PER_TASK = 256
# One sort or hash table of this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size for the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the source tables together fit the broadcast threshold. Spark greatly overestimates join sizes."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(
            int(tables.apply(index).stats().sizeInBytes())
            for index in range(tables.size())
        )
        <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *by: str) -> DataFrame:
    """Repartition data that is small but expensive to process; Spark would size its partitions by bytes."""
    return df.repartition(get_shuffle_partitions(df), *by)


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows and return enough partitions to use every core, with at most about ``ROWS_PER_TASK`` rows each."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )


def repartition_by_row_count(df: DataFrame, *by: str) -> DataFrame:
    """Repartition by key so that each partition holds at most about ``ROWS_PER_TASK`` rows.

    Spark would use no more than the session's shuffle partitions and coalesce them by compressed
    size, so task memory would grow with the table. The input is materialized first to get its row
    count. The keys must not be skewed.
    """
    materialized = materialize(df)
    return materialized.repartition(estimate_partition_count(materialized), *by)


def find_frequent_values(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Return (value, rows, all_rows) for the values that account for about ``share`` of the rows or more.

    A single pass builds a frequent-items sketch per partition, so no values are shuffled, and the
    sketches are merged by tree aggregation. Each count's error, as a fraction of all rows, is less
    than a quarter of ``share``. Nulls are not counted.
    """
    k = int(2 / share)
    max_items_tracked = F.lit(10 * k)
    values = (
        df.select(value.alias("value"))
        .dropna()
        .withColumn("part", F.spark_partition_id())
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    ).alias("sketch")
    sketches = materialize(
        values.groupBy("part").agg(sketch, F.count("*").alias("all_rows"))
    )

    max_partition_id = sketches.agg(F.max("part")).first()[0]
    while max_partition_id:
        max_partition_id //= SKETCHES_PER_TASK
        sketches = sketches.groupBy(
            F.floor(F.col("part") / SKETCHES_PER_TASK).alias("part")
        ).agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    counts = sketches.select(F.inline(top_k).alias("value", "rows"), "all_rows")
    return counts.filter(F.col("rows") >= share * F.col("all_rows"))


def force_skew_join_optimization(df: DataFrame) -> None:
    """Configure the session of ``df`` to split skewed join partitions, even at the cost of an extra shuffle."""
    df.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    where: Column | None = None,
) -> DataFrame:
    right_aliases = {key: f"_om_right_{key}" for key in keys}
    key_pairs = [
        (F.col(key), F.col(right_key)) for key, right_key in right_aliases.items()
    ]
    conditions = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns without sending a hot key to one task.

    If the lookup fits the session's broadcast threshold, Spark broadcasts it and ``df`` is not
    shuffled. If only ``df`` fits, its keys pre-filter the lookup. Otherwise the lookup is materialized
    first, which gives Spark its actual size and may still allow a broadcast. It also makes both sides
    plain shuffles, so adaptive query execution can split their skewed partitions across tasks.
    ``df`` is never evaluated ahead of the join.

    The lookup should have few rows per key. ``where`` is an additional join condition. The result has
    the columns of ``df`` in their original order, then the other columns of the lookup.
    """
    if fits_broadcast(lookup):
        return _join(df, lookup, keys, how, match_nulls, where)
    if fits_broadcast(df):
        filtered_lookup = _join(
            lookup, df.select(*keys).distinct(), keys, "left_semi", match_nulls
        )
        return _join(df, filtered_lookup, keys, how, match_nulls, where)
    force_skew_join_optimization(df)
    return _join(df, materialize(lookup), keys, how, match_nulls, where)


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join of inputs that have one or a few rows per key, and therefore no skew."""
    return _join(left, right, keys, how, match_nulls=True)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, *, unique: bool = False
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality.

    Keys known to be ``unique`` skip deduplication, so materialized keys are not materialized again.
    """
    return join_lookup(
        df,
        keys if unique else keys.distinct(),
        keys.columns,
        "left_semi",
        match_nulls=True,
    )


def _find_unmatched_keys(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return materialize(
        df.select(lookup.columns).distinct().join(lookup, lookup.columns, "left_anti")
    )


def find_unmatched_rows(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``lookup``. Assumes there are few such rows.

    If ``lookup`` is too large to broadcast, the distinct keys are compared first. The unmatched keys
    can then usually be broadcast, which still avoids shuffling the wide rows.
    """
    lookup = lookup.select(key).distinct()
    if fits_broadcast(lookup):
        return join_lookup(df, lookup, [key], "left_anti")
    return join_lookup(
        df, _find_unmatched_keys(df, lookup), [key], "left_semi", match_nulls=True
    )


def flag_unmatched_rows(
    df: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for the rows that :func:`find_unmatched_rows` returns."""
    lookup = lookup.select(key).distinct()
    if fits_broadcast(lookup):
        return join_lookup(
            df, lookup.withColumn(flag_column, F.lit(1)), [key], "left"
        ).withColumn(flag_column, F.isnull(flag_column))
    unmatched_keys = _find_unmatched_keys(df, lookup).withColumn(flag_column, F.lit(1))
    return join_lookup(df, unmatched_keys, [key], "left", match_nulls=True).withColumn(
        flag_column, F.isnotnull(flag_column)
    )
