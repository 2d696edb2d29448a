"""File system helpers for any storage Spark is configured to use (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Maps each output folder written by this run to the marker used to verify that it has not been replaced.
_own_folders: dict[str, str] = {}


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in any application."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden and metadata entries."""
    fs, hadoop_path = _open(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, hadoop_path = _open(spark, path)
    _, new_hadoop_path = _open(spark, new_path)
    fs.mkdirs(new_hadoop_path.getParent())
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise FileExistsError(f"Cannot create {new_path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file`."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _open(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def register_owned_folder(path: str, marker: str = "") -> None:
    """Register a folder as written by this run. Unless its name is unique, ``marker`` must name a unique entry in it."""
    _own_folders[path] = marker


def unregister_owned_folder(path: str) -> None:
    """Exclude a folder from cleanup because it will still be referenced after this run."""
    _own_folders.pop(path, None)


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this run wrote it, and return whether it was deleted."""
    marker = _own_folders.pop(path, None)
    if marker is None or not exists(spark, f"{path}/{marker}"):
        return False
    fs, hadoop_path = _open(spark, path)
    return fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system, self._location = _open(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
