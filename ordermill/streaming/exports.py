"""Streaming ingestion of order export files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.exports import (
    get_accepted_lines,
    parse_order_lines,
    get_rejected_lines,
)
from ordermill.operators.tables import union_tables
from ordermill.sources.feeds import read_landing_folder
from ordermill.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_stream
from ordermill.warehouse import Load, open_warehouse

LANDED_ORDERS = "landed_orders"
LANDED_REJECTS = "landed_orders_rejected"
LANDED_FILES = "landed_files"


def load_landed_order_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Load each CSV order export in the landing folder ``source`` exactly once, and return an audit row per file.

    Accepted orders go to ``landed_orders``, rejected lines to ``landed_orders_rejected`` and the audit
    rows to ``landed_files``, all in one commit. Files must be complete when they appear, so write
    them under a name that starts with ``_`` or ``.`` and then rename them.
    """

    def apply_batch(txn: Load, lines: DataFrame) -> None:
        parsed = parse_order_lines(lines)
        accepted = txn.append(LANDED_ORDERS, get_accepted_lines(parsed)).select(
            "file_name", "total_amount"
        )
        rejected = txn.append(LANDED_REJECTS, get_rejected_lines(parsed)).select(
            "file_name"
        )
        tagged = union_tables(
            {
                "accepted": accepted,
                "rejected": rejected,
                "landed": lines.select("file_name"),
            },
            "kind",
        )
        counts = (
            F.count_if(F.col("kind") == kind).alias(f"num_{kind}")
            for kind in ("accepted", "rejected")
        )
        positive_count = F.count_if(F.col("total_amount") > 0).alias("num_positive")
        txn.append(
            LANDED_FILES, tagged.groupBy("file_name").agg(*counts, positive_count)
        )

    lines = read_landing_folder(spark, source, options.files_per_batch)
    snapshot = run_stream(
        lines, open_warehouse(spark, target), LANDED_ORDERS, apply_batch, options
    )
    schema = "file_name string, num_accepted bigint, num_rejected bigint, num_positive bigint"
    audit_rows = snapshot.read(LANDED_FILES, like=schema)
    return audit_rows.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in audit_rows.columns[1:])
    )
