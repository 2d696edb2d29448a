"""Versioned Parquet tables with atomic multi-table commits.

A transaction writes new folders and then creates the next version file, which lists the folders of
every table and the batches applied so far. Readers start from a version file, so they never see a
partial write and an aborted transaction needs no rollback. A warehouse supports one writer at a time.

Upserts are merge-on-read: only changed rows are written, and they supersede older rows with the same
key at read time. Write cost therefore scales with the changes rather than the table size. Large
tables use Spark's bucketed layout so that reads shuffle only the changes. A large table that was not
written for upserts is rewritten into buckets on its first upsert.

Transactions never delete files, and no run deletes another run's files. See :meth:`Warehouse.unused_folders`.
"""

from __future__ import annotations

import copy
import functools
import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ordermill.operators.changes import BATCH_COLUMN, drop_tombstones
from ordermill.operators.joins import (
    fits_broadcast,
    find_frequent_values,
    inputs_fit_broadcast,
    join_lookup,
    join_one_to_one,
    get_shuffle_partitions,
    filter_by_keys,
)
from ordermill.sources import files
from ordermill.sources.buckets import UNBUCKETED_COLUMN, read_bucketed, write_bucketed
from ordermill.sources.literals import create_empty_dataframe
from ordermill.sources.scratch import materialize, create_temporary_folder

log = logging.getLogger(__name__)

# Compact a table's append folders or change folders once there are this many.
MAX_FOLDERS = 12
# Merge changes into the base table only once they reach this fraction of its size.
FOLD_SHARE = 0.2
# Null keys and hot keys with this fraction of the rows are stored unbucketed to avoid skew.
HOT_SHARE = 0.001


@dataclass(frozen=True)
class UpsertKey:
    """The integer key column for upserts. Setting ``unique`` skips hot key detection."""

    column: str
    unique: bool = False


@dataclass
class Table:
    """Table metadata: its storage layout and the versions in which it was last replaced and last changed."""

    schema: dict
    replaced_in: int
    changed_in: int = 0
    folders: list[str] = field(default_factory=list)
    partitioned_by: str | None = None
    key: list[str] = field(default_factory=list)
    change_schema: dict | None = None
    # Maps each change folder to its last visible version, since a folder may hold several batches.
    changes: dict[str, int] = field(default_factory=dict)
    # Number of buckets on the key, or 0 if unbucketed. A bucketed table has a single base folder.
    buckets: int = 0

    @property
    def is_compact(self) -> bool:
        """Whether the whole table is stored in a single folder."""
        return len(self.folders) == 1 and not self.changes


@dataclass
class Snapshot:
    """One version of a warehouse. Version 0 is the empty warehouse."""

    warehouse: Warehouse
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table(self, name: str) -> Table:
        """Return a table's metadata, or raise ``FileNotFoundError`` if it is not in this version."""
        if name not in self:
            raise FileNotFoundError(f"Table {name} not found in {self.warehouse.root}")
        return self.tables[name]

    def read(
        self,
        name: str,
        *,
        keys: DataFrame | None = None,
        like: StructType | str | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``keys``, whose columns must match the key of any upserts.

        With ``like``, the result has at least those columns and a missing table is treated as empty.
        ``with_deleted`` includes tombstone rows.
        """
        dfs = []
        if name in self or like is None:
            newest = (
                self._newest_batches(name, keys) if self.table(name).changes else None
            )
            dfs.append(self._unchanged_rows(name, keys, newest))
            if newest is not None:
                dfs.append(
                    self.current_changes(name, keys, newest=newest).drop(BATCH_COLUMN)
                )
        if like is not None:
            dfs.append(
                create_empty_dataframe(self.warehouse.spark, like).drop(BATCH_COLUMN)
            )
        df = functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        return df if with_deleted else drop_tombstones(df)

    def current_changes(
        self,
        name: str,
        keys: DataFrame | None = None,
        *,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Return the upserted rows that no later batch has superseded.

        Pass ``newest`` to reuse an existing lookup of the latest batch for each key.
        """
        newest = self._newest_batches(name, keys) if newest is None else newest
        return filter_by_keys(self._all_changes(name), newest, unique=True)

    def _newest_batches(self, name: str, keys: DataFrame | None) -> DataFrame:
        """Return the latest batch for each of ``keys`` (0 if unchanged), or for every changed key by default."""
        key = self.table(name).key
        newest = (
            self._all_changes(name)
            .groupBy(key)
            .agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        )
        if keys is not None:
            newest = join_one_to_one(keys.distinct(), newest, key, "left").fillna(
                {BATCH_COLUMN: 0}
            )
        # Materialize a large result because it is joined with every part of the table.
        return newest if fits_broadcast(newest) else materialize(newest)

    def _all_changes(self, name: str) -> DataFrame:
        table = self.table(name)
        change_dfs = [
            self.warehouse.scan([folder], table.change_schema).filter(
                F.col(BATCH_COLUMN) <= max_version
            )
            for folder, max_version in table.changes.items()
        ]
        return functools.reduce(DataFrame.union, change_dfs)

    def _unchanged_rows(
        self, name: str, keys: DataFrame | None, newest: DataFrame | None
    ) -> DataFrame:
        table = self.table(name)
        if not table.folders or keys is None and newest is None:
            return self.warehouse.scan(table.folders, table.schema)
        if newest is None:
            newest = keys.distinct().withColumn(BATCH_COLUMN, F.lit(0))
        on, how = (
            (table.key, "left_anti") if keys is None else (newest.columns, "left_semi")
        )

        def filter_unchanged(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return join_lookup(
                df.withColumn(BATCH_COLUMN, F.lit(0)),
                lookup_df,
                on,
                how,
                match_nulls=True,
            ).drop(BATCH_COLUMN)

        if not table.buckets or keys is not None and keys.columns != table.key:
            return filter_unchanged(
                self.warehouse.scan(table.folders, table.schema), newest
            )
        bucketed_df, unbucketed_df = self.warehouse.scan_buckets(table)
        newest = newest if fits_broadcast(newest) else materialize(newest)
        (key,) = table.key
        join_keys_df = (
            newest if keys is None else newest.filter(F.col(BATCH_COLUMN) == 0)
        )
        unchanged_df = bucketed_df.join(
            join_keys_df.select(key).toDF("_om_key"),
            F.col(key) == F.col("_om_key"),
            how,
        )
        return unchanged_df.union(filter_unchanged(unbucketed_df, newest))


class Load:
    """A set of warehouse writes that stay invisible to readers until :meth:`commit`.

    Writes return a DataFrame over the stored rows so that later steps need not recompute them.
    """

    def __init__(self, base_snapshot: Snapshot):
        self.before = base_snapshot
        self.warehouse = base_snapshot.warehouse
        self.next_version = base_snapshot.version + 1
        self._tables = copy.deepcopy(base_snapshot.tables)
        self._applied = dict(base_snapshot.applied)
        self._changed: set[str] = set()
        self._upserts: list[tuple[str, str]] = []

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.next_version:08d}-{uuid.uuid4().hex[:12]}"
        files.register_owned_folder(f"{self.warehouse.root}/{folder}")
        return folder

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = self._new_folder(name)
        self.warehouse.write_files(df, f"{self.warehouse.root}/{folder}", partition_by)
        self._changed.add(name)
        return folder

    def _write_table(
        self,
        name: str,
        df: DataFrame,
        key: UpsertKey | None = None,
        keys: DataFrame | None = None,
    ) -> Table:
        """Write a full table, bucketing it if it has a ``key`` and is too large to broadcast."""
        table = Table(df.schema.jsonValue(), self.next_version)
        if key is None or inputs_fit_broadcast(df):
            table.folders = [self._write(name, df)]
            return table
        table.key = [key.column]
        self._write_buckets(name, table, df, key.unique, keys)
        stored_df = self.warehouse.scan(table.folders, table.schema)
        # A large input may still produce few or no rows. Empty buckets have no files.
        return (
            self._write_table(name, stored_df)
            if fits_broadcast(stored_df) or not stored_df.inputFiles()
            else table
        )

    def _start_over(self, name: str, table: Table) -> DataFrame:
        self._tables[name] = table
        self._changed.add(name)
        self._applied = {
            batch: n
            for batch, n in self._applied.items()
            if not batch.startswith(f"{name}/")
        }
        return self.warehouse.scan(table.folders, table.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and its schema, and clear the batches recorded as ``<name>/...``."""
        return self._start_over(name, self._write_table(name, df))

    def replace_for_upserts(
        self, name: str, df: DataFrame, key: UpsertKey, keys: DataFrame | None = None
    ) -> DataFrame:
        """Replace a table that will receive upserts. A large table is written directly into buckets.

        For aggregates, ``keys`` may hold the key of each input row so that hot keys are detected before aggregation.
        """
        return self._start_over(name, self._write_table(name, df, key, keys))

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        upsert_keys: Mapping[str, UpsertKey] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently, preparing those in ``upsert_keys`` for upserts."""
        keys = upsert_keys or {}
        # Use one wrapper per thread: a shared one shares job properties, so execution ids would overwrite each other.
        writers = {
            name: inheritable_thread_target(self.warehouse.spark)(self._write_table)
            for name in tables
        }
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(writers[name], name, df, keys.get(name))
                for name, df in tables.items()
            }
        return {
            name: self._start_over(name, future.result())
            for name, future in futures.items()
        }

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, only: Collection[str] | None = None
    ) -> None:
        """Store rows in one folder per value of a column, replacing ``only`` some values or else all.

        A replaced value that has no rows any more disappears from the table.
        """
        if only is not None and self._tables[name].partitioned_by != column:
            raise ValueError(f"Table {name} is not stored by {column}")
        # Partition by a copy of the column so that the data files retain the original.
        partition_col = f"by_{column}"
        folder = self._write(
            name,
            df.withColumn(partition_col, F.col(column)).hint(
                "rebalance", F.col(partition_col)
            ),
            partition_col,
        )
        new_folders = [
            f"{folder}/{child}"
            for child in files.list_folder(
                self.warehouse.spark, f"{self.warehouse.root}/{folder}"
            )
        ]
        if only is None:
            self._tables[name] = Table(
                df.schema.jsonValue(), self.next_version, partitioned_by=column
            )
        table = self._tables[name]
        table.folders = [
            path for path in table.folders if path.rpartition("=")[2] not in only
        ] + new_folders

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        table = self._tables.setdefault(
            name, Table(df.schema.jsonValue(), self.next_version)
        )
        if len(table.folders) >= MAX_FOLDERS:
            self._combine_small_folders(name, table)
        table.folders.append(self._write(name, df))
        return self.warehouse.scan(table.folders[-1:], table.schema)

    def as_next_batch(self, df: DataFrame) -> DataFrame:
        """Mark rows as changes that take effect with the next commit."""
        return df.withColumn(BATCH_COLUMN, F.lit(self.next_version).cast("long"))

    def prepare_upserts(
        self, name: str, key: Sequence[str], *, unique: bool = False
    ) -> None:
        """Prepare a table's layout for upserts on ``key`` so that :meth:`read` can use its buckets.

        The data is unchanged. Set ``unique`` if the table has one row per key to skip hot key detection.
        """
        table = self._tables[name]
        if table.key and table.key != list(key):
            raise ValueError(
                f"Table {name} is kept current by {table.key}, not by {list(key)}"
            )
        table.key = list(key)
        if len(table.changes) >= MAX_FOLDERS:
            self._combine_changes(name, table)
        if not table.buckets and self._needs_buckets(table):
            self._write_buckets(
                name, table, self.warehouse.scan(table.folders, table.schema), unique
            )

    def read(
        self, name: str, keys: DataFrame, like: StructType | str | None = None
    ) -> DataFrame:
        """Like :meth:`Snapshot.read`, but use this transaction's table layout. Uncommitted upserts are excluded."""
        return Snapshot(self.warehouse, tables=self._tables).read(
            name, keys=keys, like=like
        )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert or replace all rows for each key in ``df``, using null-safe key matching.

        A row takes effect in the version given by its ``BATCH_COLUMN``. A row whose ``DELETED_COLUMN``
        is true is a tombstone that only deletes its key.
        """
        table = self._tables.setdefault(
            name, Table(df.drop(BATCH_COLUMN).schema.jsonValue(), self.next_version)
        )
        self.prepare_upserts(name, key)
        if table.changes:
            df = self.warehouse.scan([], table.change_schema).unionByName(
                df, allowMissingColumns=True
            )
        folder = self._write(name, df)
        table.change_schema = df.schema.jsonValue()
        self._upserts.append((name, folder))
        return self.warehouse.scan([folder], table.change_schema)

    def compact(self, name: str) -> None:
        """Merge a table and its changes into one folder. This transaction must not have modified the table."""
        self.rewrite(name, self.before.read(name, with_deleted=True))
        self._changed.discard(name)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Like :meth:`compact`, but write ``df``. Unlike :meth:`replace`, keep the table's key and batches."""
        table = self._tables[name]
        if table.partitioned_by:
            raise ValueError(
                f"Table {name} must keep one folder per {table.partitioned_by}"
            )
        if self._needs_buckets(table):
            self._write_buckets(name, table, df)
        else:
            table.folders, table.buckets = [self._write(name, df)], 0
        table.schema, table.changes = df.schema.jsonValue(), {}
        self._changed.add(name)

    def _needs_buckets(self, table: Table) -> bool:
        """Return whether the table has a single integer upsert key and is too large to broadcast."""
        if len(table.key) != 1 or not table.folders or table.partitioned_by:
            return False
        df = self.warehouse.scan(table.folders, table.schema)
        is_integer = isinstance(
            df.schema[table.key[0]].dataType, IntegerType | LongType
        )
        return is_integer and not fits_broadcast(df) and not df.isEmpty()

    def _write_buckets(
        self,
        name: str,
        table: Table,
        df: DataFrame,
        unique: bool = False,
        keys: DataFrame | None = None,
    ) -> None:
        key = F.col(table.key[0])
        num_buckets = get_shuffle_partitions(df)
        keys = df if keys is None else keys
        hot_keys = (
            []
            if unique
            else find_frequent_values(
                keys, key, max(HOT_SHARE, 0.5 / num_buckets)
            ).collect()
        )
        is_unbucketed = key.isNull() | key.isin([row.value for row in hot_keys])
        folder = self._new_folder(name)
        write_bucketed(
            df,
            f"{self.warehouse.root}/{folder}",
            table.key[0],
            num_buckets,
            is_unbucketed,
        )
        table.folders, table.buckets = [folder], num_buckets

    def _combine_small_folders(self, name: str, table: Table) -> None:
        by_size = sorted(
            table.folders, key=lambda folder: self.warehouse.size([folder])
        )
        small_folders = by_size[: MAX_FOLDERS // 2]
        large_folders = by_size[MAX_FOLDERS // 2 :]
        table.folders = [
            *large_folders,
            self._write(name, self.warehouse.scan(small_folders, table.schema)),
        ]

    def _combine_changes(self, name: str, table: Table) -> None:
        if self.warehouse.size(table.changes) >= FOLD_SHARE * self.warehouse.size(
            table.folders
        ):
            self.compact(name)
        else:
            table.changes = {
                self._write(
                    name, self.before.current_changes(name)
                ): self.before.version
            }

    def record(self, batch: str, high_water_mark: int) -> None:
        """Record a feed's progress in ``applied``, to be committed atomically with the writes."""
        self._applied[batch] = high_water_mark

    def commit(self) -> Snapshot:
        """Publish the next version.

        If the upserts span several batches, commit once per batch, in order. If another job has
        committed since this transaction began, the commit fails and changes nothing.
        """
        version = self.next_version
        for name, folder in self._upserts:
            self._tables[name].changes[folder] = version
        for name in self._changed:
            self._tables[name].changed_in = version
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "applied": self._applied,
        }
        files.create_text(
            self.warehouse.spark,
            self.warehouse.version_file(version),
            json.dumps(manifest),
        )
        self.next_version += 1
        return Snapshot(
            self.warehouse, version, copy.deepcopy(self._tables), dict(self._applied)
        )


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_file(self, version: int) -> str:
        """Return the path of a version file. The version is committed once this file exists."""
        return f"{self.root}/_versions/{version:08d}.json"

    def latest_version(self) -> int:
        """Find the latest version by binary search, since a streaming job creates too many versions to list."""
        low, high = 0, 1
        while files.exists(self.spark, self.version_file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if files.exists(self.spark, self.version_file(middle))
                else (low, middle)
            )
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at the given version, or the latest by default."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(files.read_text(self.spark, self.version_file(version)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self, version, tables, manifest["applied"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def begin(self) -> Load:
        """Begin a transaction based on the latest version."""
        return Load(self.snapshot())

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the stored rows."""
        return self.publish_all({name: df})[name]

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables atomically and return the stored rows of each."""
        transaction = self.begin()
        stored_dfs = transaction.replace_all(tables)
        transaction.commit()
        return stored_dfs

    def write_files(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        """Write a DataFrame to a new folder as Parquet."""
        df.write.parquet(path, partitionBy=partition_by)

    def scan(self, folders: Sequence[str], schema: dict) -> DataFrame:
        """Read the given warehouse folders with an explicit schema."""
        struct = StructType.fromJson(schema)
        if not folders:
            return create_empty_dataframe(self.spark, struct)
        return (
            self.spark.read.schema(struct)
            .parquet(*(f"{self.root}/{folder}" for folder in folders))
            .drop(UNBUCKETED_COLUMN)
        )

    def scan_buckets(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Read a bucketed table and return its bucketed and unbucketed rows separately."""
        bucketed_folders, unbucketed_folders = (
            [folder] if files.exists(self.spark, f"{self.root}/{folder}") else []
            for folder in (
                f"{table.folders[0]}/{UNBUCKETED_COLUMN}={flag}"
                for flag in ("false", "true")
            )
        )
        unbucketed_df = self.scan(unbucketed_folders, table.schema)
        if not bucketed_folders:
            return self.scan([], table.schema), unbucketed_df
        return (
            read_bucketed(
                self.spark,
                f"{self.root}/{bucketed_folders[0]}",
                unbucketed_df.schema,
                table.key[0],
                table.buckets,
            ),
            unbucketed_df,
        )

    def size(self, folders: Collection[str]) -> int:
        """Return the total size of the given warehouse folders in bytes."""
        return sum(
            files.size(self.spark, f"{self.root}/{folder}") for folder in folders
        )

    def unused_folders(
        self, keep_versions: int = 1, tables: Collection[str] = ()
    ) -> list[str]:
        """List the folders of ``tables`` (default: all) that the last ``keep_versions`` versions do not reference.

        Call this only while no transaction is in progress.
        """
        latest = self.latest_version()
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for version in range(max(1, latest - keep_versions + 1), latest + 1)
            for table in self.snapshot(version).tables.values()
            for folder in (*table.folders, *table.changes)
        }
        existing_folders = [
            f"{name}/{folder}"
            for name in tables or files.list_folder(self.spark, self.root)
            for folder in files.list_folder(self.spark, f"{self.root}/{name}")
            if folder[:8].isdigit()
        ]
        return [
            f"{self.root}/{folder}"
            for folder in existing_folders
            if folder not in referenced_folders
        ]

    def remove_own_unused_folders(
        self, keep_versions: int = 1, tables: Collection[str] = ()
    ) -> list[str]:
        """Delete the :meth:`unused_folders` written by this run and return the remaining ones."""
        unused = self.unused_folders(keep_versions, tables)
        return [
            folder
            for folder in unused
            if not files.remove_owned_folder(self.spark, folder)
        ]


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, or if it is None, a temporary one that lasts until the application ends."""
    if target is None:
        target = create_temporary_folder(spark).path
        log.info(
            "No target given; the tables stay in %s until this application ends", target
        )
    return Warehouse(spark, target)
