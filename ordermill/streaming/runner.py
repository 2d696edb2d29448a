"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.copies import dedup_within_partitions
from ordermill.sources import files
from ordermill.sources.scratch import Workspace, materialized
from ordermill.warehouse import Load, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Keep state in RocksDB instead of on the heap, and checkpoint only each batch's state changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings for a stream.

    By default the stream processes all available data, in batches of at most ``files_per_batch`` files,
    and stops. With a trigger ``interval`` such as ``"1 minute"`` it runs until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` with no watermark. Select and filter first; the state store holds only ids."""
    return dedup_within_partitions(feed, "message_id").dropDuplicates(["message_id"])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``_STATE_SETTINGS`` not set in the session. A query keeps its startup settings."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Load, DataFrame], object],
    options: StreamOptions,
    *,
    output_mode: str = "append",
    reads_once: bool = False,
    after_batch: Callable[[], None] | None = None,
) -> Snapshot:
    """Call ``apply_batch`` on each micro-batch in its own transaction, and return the final snapshot.

    The batch id is committed with the batch's writes. On restart Spark resumes from the checkpoint
    in the warehouse and replays the last batch, which is skipped if it was already committed.
    Each batch is materialized first, unless ``reads_once`` declares that ``apply_batch`` makes a
    single full pass over it.
    """
    progress_key = f"stream:{name}"
    checkpoint = f"{warehouse.root}/_checkpoints/{name}"
    if progress_key in warehouse.snapshot().applied and not files.exists(
        warehouse.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which messages {name} has already applied"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        if batch_id <= txn.before.applied.get(progress_key, -1):
            # Spark commits state only when a batch is evaluated, so even a skipped batch needs a no-op write.
            batch.write.save(format="noop", mode="append")
        else:
            with Workspace(), (
                nullcontext(batch)
                if reads_once
                else materialized(warehouse.spark, batch)
            ) as df:
                apply_batch(txn, df)
            txn.record(progress_key, batch_id)
            log.info(
                "Applied batch %d of %s as version %d",
                batch_id,
                name,
                txn.commit().version,
            )
        if after_batch:
            with Workspace():
                after_batch()

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(warehouse.spark):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.snapshot()
