"""Read and write bucketed Parquet, which Spark can join and group by the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each folder is registered as an external table
just long enough to plan the read or finish the write. Dropping the table leaves the files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.sources import files

# Partition column that separates unbucketed rows from bucketed rows.
UNBUCKETED_COLUMN = "_om_loose"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.ordermill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    is_unbucketed: Column | None = None,
) -> None:
    """Write ``df`` to a new folder, with one file per bucket, sorted by the key.

    With ``is_unbucketed``, the buckets go in the ``_om_loose=false`` partition. Rows matching the condition,
    such as those of a hot integer key, are spread across all tasks and written to ``_om_loose=true``.
    """
    spark = df.sparkSession
    if is_unbucketed is None:
        writer = df.repartition(num_buckets, key).write
    else:
        shuffle_key = F.when(is_unbucketed, F.spark_partition_id()).otherwise(
            F.col(key)
        )
        repartitioned = df.withColumns(
            {UNBUCKETED_COLUMN: is_unbucketed, "_om_task": shuffle_key}
        ).repartition(num_buckets, "_om_task")
        writer = repartitioned.drop("_om_task").write.partitionBy(UNBUCKETED_COLUMN)
    writer = writer.bucketBy(num_buckets, key).sortBy(key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with the same key and number of buckets."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = (
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)
