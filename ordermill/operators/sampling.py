"""Deterministic sampling that depends only on the data and a seed, not on storage layout or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.copies import row_hash
from ordermill.operators.joins import join_lookup
from ordermill.operators.ranking import (
    first_per_group,
    cumulative_window,
    top_n_per_group,
)
from ordermill.sources.scratch import materialize

# Hash buckets per stratum for counting rows. For a sample of 100, about 3% of rows remain as candidates.
NUM_BUCKETS = 16_384


def _random_wait_time(seed: int, copy_number: Column) -> Column:
    """Return the exponential inter-arrival time of a row's next copy, after ``copy_number - 1`` arrivals."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), "_om_row", copy_number.cast("long")), 11
    )
    return -F.log((random_bits + 1) / 2.0**53) / (F.col("_om_copies") - copy_number + 1)


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding the stratum size as ``stratum_rows``.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicate rows share a hash but must be sampled independently, so they are counted and their
    arrival times are computed as a cumulative sum of inter-arrival times.

    The first pass counts rows per hash bucket. That count is an upper bound on a row's number of
    copies, so the second pass can prune nearly all rows by arrival time before the shuffle.
    """
    hashed = df.withColumn("_om_row", row_hash(df.schema)).withColumn(
        "_om_cell", F.pmod("_om_row", NUM_BUCKETS)
    )
    buckets = hashed.groupBy(stratum_col, "_om_cell").agg(
        F.count("*").alias("_om_copies")
    )
    buckets = materialize(
        buckets.withColumn(
            "stratum_rows", F.sum("_om_copies").over(Window.partitionBy(stratum_col))
        )
    )

    # With this many expected arrivals, the probability of an incomplete sample is about 1e-40.
    oversample_size = 4 * sample_size + 100
    is_candidate = (
        _random_wait_time(seed, F.lit(1)) * (F.col("stratum_rows") - oversample_size)
        <= oversample_size
    )
    candidates = join_lookup(
        hashed, buckets, [stratum_col, "_om_cell"], match_nulls=True
    ).filter(is_candidate)
    candidates = materialize(candidates.drop("_om_cell", "_om_copies"))

    copy_counts = candidates.groupBy(stratum_col, "stratum_rows", "_om_row").agg(
        F.count("*").alias("_om_copies")
    )
    copy_number = F.explode(
        F.sequence(F.lit(1), F.least("_om_copies", F.lit(sample_size)))
    )
    copies = copy_counts.filter(is_candidate).withColumn("_om_copy", copy_number)
    copy_window = cumulative_window(
        Window.partitionBy(stratum_col, "_om_row").orderBy("_om_copy")
    )
    copies = copies.withColumn(
        "_om_time", F.sum(_random_wait_time(seed, F.col("_om_copy"))).over(copy_window)
    )
    selected = top_n_per_group(
        copies,
        [stratum_col],
        [F.col("_om_time"), F.col("_om_row")],
        sample_size,
        "_om_place",
    )
    sample_counts = selected.groupBy("_om_row").agg(F.count("*").alias("_om_drawn"))

    matched = join_lookup(candidates, materialize(sample_counts), ["_om_row"])
    deduplicated = first_per_group(matched, ["_om_row"], [F.col("_om_drawn")])
    sampled = deduplicated.withColumn(
        "_om_copy", F.explode(F.sequence(F.lit(1), "_om_drawn"))
    )
    return sampled.drop("_om_row", "_om_drawn", "_om_copy")
