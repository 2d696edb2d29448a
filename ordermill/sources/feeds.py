"""Streaming readers for the feeds and the export landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ordermill.sources import files
from ordermill.sources.raw import CATALOG, SchemaMismatchError, resolve_table
from ordermill.sources.schemas import SCHEMAS


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores a new file that is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files as they arrive, using its declared schema."""
    location = resolve_table(spark, source, feed)
    reader = _create_stream_reader(spark, files_per_batch)
    if source.startswith(CATALOG):
        return reader.table(location).select(SCHEMAS[feed].names)
    if not location.endswith(".parquet"):
        raise SchemaMismatchError(f"{location} cannot be streamed; feeds are Parquet")
    # A file stream source requires a folder or a glob, so use a glob for single-file feeds.
    path = (
        f"{source}/{{{feed}.parquet}}" if files.is_file(spark, location) else location
    )
    return reader.schema(SCHEMAS[feed]).parquet(path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (file_name, line) rows from the text files that land in a folder or its subfolders.

    An export may also arrive as part files in a ``file_name=<escaped name>`` partition, as written by Spark's
    ``partitionBy``. This supports very large exports and names that are not valid file names.
    """
    lines = _create_stream_reader(spark, files_per_batch).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    path = _percent_decode(F.col("_metadata.file_path"))
    partition_value = F.regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1)
    decoded_name = F.nullif(
        _percent_decode(partition_value), F.lit("__HIVE_DEFAULT_PARTITION__")
    )
    file_name = F.when(
        partition_value == "", F.substring_index(path, "/", -1)
    ).otherwise(decoded_name)
    return lines.select(
        file_name.alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
