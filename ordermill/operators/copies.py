"""Operators for duplicate rows that scale to any number of copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ordermill.functions.text import named
from ordermill.operators.joins import repartition_for_compute

# Maximum number of copies of a row that a task generates in one step.
CHUNK = 10_000


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the entire row."""
    values = [
        (
            F.to_json(named(f.name))
            if isinstance(f.dataType, ArrayType | MapType | StructType)
            else named(f.name)
        )
        for f in schema
    ]
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return F.xxhash64(*values, *(value.isNull() for value in values))


def dedup_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null key within each Arrow batch; duplicates across batches may remain.

    Spark deduplicates a stream only after the shuffle, so without this step all copies of a message
    that a producer resends in a loop would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def undo_join_fanout(df: DataFrame, fanout_column: str) -> DataFrame:
    """Undo a join fan-out that multiplied each row by the factor in ``fanout_column``.

    Identical rows are counted and then regenerated in chunks, so no single task handles all of them.
    """
    duplicate_counts = (
        df.filter(F.col(fanout_column) > 1)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_om_found"))
    )
    target_count = F.ceil(F.col("_om_found") / F.col(fanout_column))
    chunks = duplicate_counts.withColumn(
        "_om_first", F.explode(F.sequence(F.lit(1), target_count, F.lit(CHUNK)))
    )
    copy_index = F.explode(
        F.sequence("_om_first", F.least(F.col("_om_first") + (CHUNK - 1), target_count))
    )
    restored = (
        repartition_for_compute(chunks)
        .withColumn("_om_copy", copy_index)
        .drop("_om_found", "_om_first", "_om_copy")
    )
    return df.filter(F.col(fanout_column) == 1).unionByName(restored)
