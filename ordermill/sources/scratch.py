"""Intermediate results, kept in the folder that the cluster shares (``spark.checkpoint.dir``)."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_by_dataframe: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_open_folders: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "open_folders", default=None
)


@functools.cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="ordermill-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_folder()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for persistent output when the caller specifies no target."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a shared temporary folder, deleted when the enclosing :class:`Workspace` or the application exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if (open_folders := _open_folders.get()) is not None:
        open_folders.append(folder)
    return folder


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files right after each write in this block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: files.TemporaryFolder
) -> DataFrame:
    with discarding_shuffles(rows.sparkSession):
        rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _folders_by_dataframe[materialized_df] = folder
    return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared folder and reading it back.

    This truncates the lineage and tolerates executor loss. Unlike an RDD checkpoint, it preserves
    column pruning and gives Spark accurate size statistics for join planning. The files are deleted
    when the enclosing :class:`Workspace` exits, or at application exit if there is none.
    """
    if rows in _folders_by_dataframe:
        return rows
    return _write_and_read(
        rows.sparkSession, rows, create_temporary_folder(rows.sparkSession)
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a new :class:`Workspace` and yield the result, read back with ``spark``."""
    with Workspace():
        yield _write_and_read(spark, rows, create_temporary_folder(spark))


class Workspace:
    """Context manager that deletes its intermediate results on exit, except those passed to :meth:`keep`."""

    def __enter__(self) -> Workspace:
        self._outer, self._own = _open_folders.get(), []
        self._token = _open_folders.set(self._own)
        return self

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and retain its files after this workspace exits."""
        materialized_df = materialize(rows)
        if (folder := _folders_by_dataframe[materialized_df]) in self._own:
            self._own.remove(folder)
            if self._outer is not None:
                self._outer.append(folder)
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete a materialized DataFrame's files immediately if this workspace owns them."""
        if (folder := _folders_by_dataframe.get(materialized_df)) in self._own:
            self._own.remove(folder)
            folder.close()

    def __exit__(self, *exc_info: object) -> None:
        _open_folders.reset(self._token)
        for folder in self._own:
            folder.close()
