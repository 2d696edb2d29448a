"""Helpers for running NumPy code over a partition's texts in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ordermill
from ordermill.functions.text import named
from ordermill.sources import files
from ordermill.sources.scratch import get_shared_folder

# Chunks of this size keep intermediate arrays within the CPU caches.
CHUNK_BYTES = 256 * 1024
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 256

Columns = Sequence[Iterable]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(ordermill.__file__).parent
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/ordermill-modules.zip"
        files.create_file(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: Column | str) -> Column:
    """Convert the column to valid UTF-8 text, replacing nulls with empty strings."""
    text = named(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def to_utf8_bytes(column: Column | str) -> Column:
    """Apply :func:`sanitize_text` and cast to binary, the format in which tasks receive texts."""
    return sanitize_text(column).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` whose lowercased names are not in ``names``."""
    return [named(column) for column in df.columns if column.lower() not in names]


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``limit`` bytes. An oversized row is never split."""
    row_bytes = sizes.astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split ``texts`` with :func:`iter_chunk_slices` and yield each slice with its texts."""
    for row_slice in iter_chunk_slices(pc.binary_length(texts).to_numpy(), limit):
        yield row_slice, texts[row_slice].to_pylist()


@contextmanager
def small_batches(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap Arrow batches at about ``limit`` bytes. The JVM and Python each buffer a whole batch."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, limit)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _release_arrow_memory() -> None:
    """Release Arrow's freed buffers, which Spark's idle Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()


def annotate(
    df: DataFrame,
    column: str,
    schema: str,
    compute: Callable[[list[bytes]], Columns],
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``compute`` to chunks of the texts in ``column``.

    This needs no shuffle, and only the text column is sent to the Python workers.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_results = [
                _to_record_batch(compute(chunk), arrow_schema)
                for _, chunk in iter_text_chunks(texts, limit)
            ]
            yield pa.concat_batches(chunk_results).to_struct_array()
        _release_arrow_memory()

    # Wrap the UDF in a generator expression so that pushing down a later filter cannot evaluate it twice.
    return df.select(
        *columns_except(df, *return_type.names),
        F.inline(F.array(annotate_udf(to_utf8_bytes(column)))),
    )


def map_partitions(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and return its columnar output as a DataFrame."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_arrow_memory()

    return df.mapInArrow(process_partition, schema)
