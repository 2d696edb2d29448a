"""Full refresh: read the extract, clean it, and overwrite the dimension and fact tables together."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.customers import clean_customers
from ordermill.operators.orders import clean_orders
from ordermill.operators.rates import upsert_rates, get_latest_feed_rates
from ordermill.operators.tables import count_rows, union_tables
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS
from ordermill.sources.csv_files import replace_csv_outputs
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.outputs import replacing_outputs
from ordermill.sources.raw import is_read_failure, read_table, retry_reads
from ordermill.sources.schemas import EXTRACT_TABLES
from ordermill.sources.scratch import new_output_path, create_temporary_folder
from ordermill.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

# Output name for each table in the CSV fallback.
FALLBACK_NAMES = {DIM_CUSTOMERS: "clean_customers", FCT_ORDERS: "clean_orders"}
# No file system is registered for this scheme, so writes fail regardless of cluster or permissions.
UNREACHABLE_TARGET = "unreachable://warehouse"

# Cleaning is lazy, so its errors surface during a write. These are Spark's error conditions for invalid values.
_CLEANING_ERRORS = (
    "USER_RAISED_EXCEPTION",
    "CAST_INVALID_INPUT",
    "CAST_OVERFLOW",
    "NUMERIC_VALUE_OUT_OF_RANGE",
)


class StepCount(NamedTuple):
    """Input and output row counts for one refresh step."""

    step: str
    rows_in: int
    rows_out: int


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the output location, the customer and order tables read back from it, and row counts."""

    location: str
    used_fallback: bool
    tables: dict[str, DataFrame]
    counts: list[StepCount]


def _log_written(table: str) -> None:
    log.info("Wrote %s", table)


def run_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
    after_write: Callable[[str], None] = _log_written,
    *,
    plain: bool = False,
    corrected_rates: bool = False,
) -> RefreshResult:
    """Overwrite ``dim_customers`` and ``fct_orders`` in ``target`` with the cleaned tables from ``source``.

    * A missing source fails the run before anything is written.
    * A failed read is retried twice, five seconds apart.
    * A value that cannot be cleaned is logged and fails the run.
    * If the target is not writable, the tables overwrite the CSV folders ``clean_customers`` and
      ``clean_orders`` in ``fallback``, and the run succeeds.
    * An interrupted run leaves the previous tables in place and is safe to rerun.
    * A process that refreshes repeatedly prunes its own old versions, retaining the previous one for active readers.

    ``after_write`` is called with each table name once its files are written, before either table is published.
    With ``plain``, each table is written to an unversioned Parquet folder of the same name instead of a
    warehouse. With ``corrected_rates``, the rate feed overrides the extract's rates.
    """
    warehouse = open_warehouse(spark, target)
    fallback_path = fallback or new_output_path(spark, "fallback")

    def attempt_refresh() -> RefreshResult:
        raw_tables = {name: read_table(spark, source, name) for name in EXTRACT_TABLES}
        rates = raw_tables["exchange_rates"]
        if corrected_rates:
            rates = upsert_rates(
                rates, get_latest_feed_rates(read_table(spark, source, "rate_feed"))
            )
        try:
            cleaned = {
                DIM_CUSTOMERS: clean_customers(raw_tables["raw_customers"]),
                FCT_ORDERS: clean_orders(raw_tables["raw_orders"], rates),
            }
            used_fallback, published, observed_counts = _publish_or_fall_back(
                warehouse, fallback_path, cleaned, after_write, plain
            )
        except Exception as error:
            if not is_read_failure(error):
                log.exception(
                    "Cleaning failed"
                    if _is_cleaning_error(error)
                    else "The refresh failed"
                )
            raise
        location = fallback_path if used_fallback else warehouse.root
        return RefreshResult(
            location,
            used_fallback,
            published,
            _build_step_counts(raw_tables | published, observed_counts),
        )

    result = retry_reads(attempt_refresh)
    if not plain and not result.used_fallback:
        warehouse.remove_own_unused_folders(keep_versions=2, tables=result.tables)
    for step_count in result.counts:
        log.info("%s: %d rows in, %d rows out", *step_count)
    return result


def _is_cleaning_error(error: Exception) -> bool:
    return any(condition in str(error) for condition in _CLEANING_ERRORS)


def _is_cancellation(error: Exception) -> bool:
    """Return whether the job was cancelled. Ctrl-C surfaces as a Py4J error without a Java exception."""
    is_interrupted_call = isinstance(error, Py4JError) and not isinstance(
        error, Py4JJavaError
    )
    return is_interrupted_call or "SPARK_JOB_CANCELLED" in str(error)


def _publish(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    after_write: Callable[[str], None],
) -> dict[str, DataFrame]:
    txn, published = warehouse.begin(), {}
    for name, df in tables.items():
        published[name] = txn.replace(name, df)
        after_write(name)
    txn.commit()
    return published


def _publish_plain(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    after_write: Callable[[str], None],
) -> dict[str, DataFrame]:
    if warehouse.latest_version():
        raise FileExistsError(
            f"{warehouse.root} holds versioned tables, which plain ones would displace"
        )
    with replacing_outputs(warehouse.spark, warehouse.root) as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")
            after_write(name)
    return {
        name: warehouse.scan([name], df.schema.jsonValue())
        for name, df in tables.items()
    }


def _publish_or_fall_back(
    warehouse: Warehouse,
    fallback_path: str,
    tables: Mapping[str, DataFrame],
    after_write: Callable[[str], None],
    plain: bool,
) -> tuple[bool, dict[str, DataFrame], dict[str, int]]:
    """Publish the tables or fall back to CSV. Return (fallback used, tables read back, observed row counts)."""
    try:
        return (
            False,
            (_publish_plain if plain else _publish)(warehouse, tables, after_write),
            {},
        )
    except Exception as error:
        if (
            is_read_failure(error)
            or _is_cleaning_error(error)
            or _is_cancellation(error)
        ):
            raise
        log.exception(
            "Cannot write to %s; saving CSV files in %s instead",
            warehouse.root,
            fallback_path,
        )
    return True, *_save_as_csv(warehouse.spark, fallback_path, tables)


def _save_as_csv(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the tables as CSV, read them back, and return them with their row counts.

    Counts are observed in the write stage to avoid parsing the CSV again. Spark records the metrics of
    that final stage once per partition, so the counts stay exact when tasks are retried.
    """
    observations = {name: Observation() for name in tables}
    row_count = F.count("*").alias("rows")
    outputs = {
        FALLBACK_NAMES[name]: df.observe(observations[name], row_count)
        for name, df in tables.items()
    }
    saved = replace_csv_outputs(spark, folder, outputs)
    return dict(zip(tables, saved, strict=True)), {
        name: obs.get["rows"] for name, obs in observations.items()
    }


def _build_step_counts(
    tables: Mapping[str, DataFrame], observed_counts: dict[str, int]
) -> list[StepCount]:
    row_counts = observed_counts | count_rows(
        {name: df for name, df in tables.items() if name not in observed_counts}
    )
    steps = [
        ("extract_customers", "raw_customers", "raw_customers"),
        ("extract_orders", "raw_orders", "raw_orders"),
        ("extract_exchange_rates", "exchange_rates", "exchange_rates"),
        ("clean_customers", "raw_customers", DIM_CUSTOMERS),
        ("clean_orders", "raw_orders", FCT_ORDERS),
        ("load_dim_customers", DIM_CUSTOMERS, DIM_CUSTOMERS),
        ("load_fct_orders", FCT_ORDERS, FCT_ORDERS),
    ]
    return [
        StepCount(step, row_counts[table_in], row_counts[table_out])
        for step, table_in, table_out in steps
    ]


def etl_full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
    plain: bool = False,
    corrected_rates: bool = False,
) -> DataFrame:
    """Rebuild the customer dimension and order facts from the extract, and return the union of the stored tables.

    The ``target`` column identifies each row's table. ``plain`` writes unversioned Parquet folders readable by any
    SQL engine, and ``corrected_rates`` applies the rate feed. See :func:`run_refresh` for error handling.
    """
    result = run_refresh(
        spark, source, target, fallback, plain=plain, corrected_rates=corrected_rates
    )
    return union_tables(result.tables, "target")


def etl_run_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Run a full refresh and return the input and output row counts for each step."""
    counts = run_refresh(spark, source, target, fallback).counts
    return create_small_dataframe(
        spark, counts, "step string, rows_in bigint, rows_out bigint"
    )


def etl_csv_fallback(
    spark: SparkSession, source: str, fallback: str | None = None
) -> DataFrame:
    """Simulate a target outage during a refresh and read back the two CSV outputs.

    This verifies ahead of time that the fallback location is writable and that no value is lost in the
    CSV round trip. The ``output`` column identifies each row's output.
    """
    result = run_refresh(
        spark,
        source,
        UNREACHABLE_TARGET,
        fallback or create_temporary_folder(spark).path,
    )
    return union_tables(
        {FALLBACK_NAMES[name]: df for name, df in result.tables.items()}, "output"
    )
