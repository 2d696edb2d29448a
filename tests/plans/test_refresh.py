import logging
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS
from ordermill.plans.load import refresh as module
from ordermill.plans.load.refresh import etl_full_refresh, run_refresh
from ordermill.sources import raw
from ordermill.sources.schemas import EXTRACT_TABLES
from ordermill.warehouse import Warehouse
from tests.shop import Shop, customer, add_sequence_numbers, order, rate
from tests.support import Stopped, to_multiset


@pytest.fixture
def shop(shop):
    return shop.add(
        raw_customers=add_sequence_numbers(
            "row_seq", [customer(1), customer(1), customer(2)]
        ),
        raw_orders=[
            order(1, 10.0, "EUR"),
            order(2, 0.0),
            order(3, 5.0, customer_id=99),
        ],
        exchange_rates=[rate("EUR", 1.5), rate("EUR", 1.5)],
    )


@pytest.fixture
def fallback(tmp_path):
    return str(tmp_path / "fallback")


def get_table_row_counts(warehouse):
    snapshot = warehouse.snapshot()
    return {name: snapshot.read(name).count() for name in snapshot.tables}


def test_overwrites_both_tables_and_logs_row_counts(spark, shop, target, caplog):
    warehouse = Warehouse(spark, target)
    warehouse.publish(FCT_ORDERS, spark.range(9))
    with caplog.at_level(logging.INFO, "ordermill"):
        refresh = run_refresh(spark, shop.source, target)
    assert not refresh.used_fallback
    assert get_table_row_counts(warehouse) == {DIM_CUSTOMERS: 2, FCT_ORDERS: 3}
    assert "id" not in warehouse.read(FCT_ORDERS).columns
    assert "clean_customers: 3 rows in, 2 rows out" in caplog.messages


def test_preserves_extra_source_columns(spark, shop, tmp_path):
    extended_source = str(tmp_path / "wider")
    for table in EXTRACT_TABLES:
        df = raw.read_table(spark, shop.source, table).withColumn("a.b", F.lit(table))
        df.write.parquet(f"{extended_source}/{table}.parquet")
    tables = run_refresh(spark, extended_source).tables
    assert to_multiset(tables[DIM_CUSTOMERS], "a.b") == {("raw_customers",): 2}
    assert to_multiset(tables[FCT_ORDERS], "a.b") == {("raw_orders",): 3}


def test_missing_source_table_fails_before_any_write(
    spark, shop, tmp_path, target, fallback
):
    partial_source = str(tmp_path / "partial")
    for table in ("raw_customers", "raw_orders"):
        raw.read_table(spark, shop.source, table).write.parquet(
            f"{partial_source}/{table}.parquet"
        )
    with pytest.raises(FileNotFoundError, match="exchange_rates"):
        run_refresh(spark, partial_source, target, fallback)
    assert not Path(target).exists()
    assert not Path(fallback).exists()


def test_cleaning_error_is_logged_and_aborts_publish(
    spark, shop, target, fallback, caplog
):
    shop.add(raw_orders=[order(4, math.inf)])
    with pytest.raises(PySparkException, match="infinite"):
        run_refresh(spark, shop.source, target, fallback)
    assert "Cleaning failed" in caplog.messages
    assert get_table_row_counts(Warehouse(spark, target)) == {}
    assert not Path(fallback).exists()


def test_single_write_failure_falls_back_to_csv_for_both_tables(
    spark, shop, target, fallback, caplog
):
    Path(target).mkdir()
    (Path(target) / FCT_ORDERS).write_text("a file where the table's folder should be")
    refresh = run_refresh(spark, shop.source, target, fallback)
    assert (refresh.used_fallback, refresh.location) == (True, fallback)
    assert "Cannot write" in caplog.text
    assert get_table_row_counts(Warehouse(spark, target)) == {}
    header = next(Path(fallback).glob("clean_orders/*.csv")).read_text().splitlines()[0]
    assert (
        header
        == "order_id,customer_id,order_date,total_amount,currency,status,note,usd_amount"
    )

    rerun_df = etl_full_refresh(
        spark, shop.add(raw_orders=[order(4, 1.0)]).source, target, fallback
    )
    assert to_multiset(rerun_df, "target") == {(DIM_CUSTOMERS,): 2, (FCT_ORDERS,): 4}
    csv_dfs = [
        spark.read.csv(f"{fallback}/{name}", header=True)
        for name in ("clean_customers", "clean_orders")
    ]
    assert [df.count() for df in csv_dfs] == [2, 4]


@pytest.mark.parametrize("broadcast", [True, False])
def test_fallback_counts_rows_without_rereading_csv(
    spark, shop, fallback, monkeypatch, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    original_count_rows = module.count_rows
    counted_files = []

    def spy_count_rows(tables):
        counted_files.extend(file for df in tables.values() for file in df.inputFiles())
        return original_count_rows(tables)

    monkeypatch.setattr(module, "count_rows", spy_count_rows)
    shop.add(
        raw_customers=[
            customer(None, full_name=None, row_seq=8),
            customer(None, full_name="", row_seq=9),
        ],
        raw_orders=[
            *[order(None, 2.0, customer_id=None, note='two\n"lines"')] * 2,
            order(4, None),
        ],
    )
    refresh = run_refresh(spark, shop.source, module.UNREACHABLE_TARGET, fallback)
    assert refresh.counts == [
        ("extract_customers", 5, 5),
        ("extract_orders", 6, 6),
        ("extract_exchange_rates", 2, 2),
        ("clean_customers", 5, 3),
        ("clean_orders", 6, 5),
        ("load_dim_customers", 3, 3),
        ("load_fct_orders", 5, 5),
    ]
    assert [df.count() for df in refresh.tables.values()] == [3, 5]
    assert not [file for file in counted_files if file.endswith(".csv")]


@pytest.mark.parametrize("orders", [[], [order(1, 0.0)]])
def test_empty_csv_outputs_report_zero_rows(
    spark, tmp_path, fallback, no_broadcast, orders
):
    source = Shop(tmp_path / "empty").add(raw_orders=orders).source
    refresh = run_refresh(spark, source, module.UNREACHABLE_TARGET, fallback)
    assert refresh.counts[-2:] == [
        ("load_dim_customers", 0, 0),
        ("load_fct_orders", 0, 0),
    ]
    assert [df.count() for df in refresh.tables.values()] == [0, 0]


def test_publishes_both_tables_atomically(spark, shop, target, fallback):
    def crash_after_write(table):
        raise Stopped(table)

    run_refresh(spark, shop.source, target, fallback)
    shop.add(raw_customers=[customer(3, row_seq=99)], raw_orders=[order(4, 1.0)])
    with pytest.raises(Stopped, match=DIM_CUSTOMERS):
        run_refresh(spark, shop.source, target, fallback, after_write=crash_after_write)
    assert get_table_row_counts(Warehouse(spark, target)) == {
        DIM_CUSTOMERS: 2,
        FCT_ORDERS: 3,
    }
    assert not Path(fallback).exists()

    run_refresh(spark, shop.source, target, fallback)
    assert get_table_row_counts(Warehouse(spark, target)) == {
        DIM_CUSTOMERS: 3,
        FCT_ORDERS: 4,
    }


def test_interrupted_write_does_not_trigger_csv_fallback(
    spark, shop, target, fallback, monkeypatch
):
    def interrupt(*args):
        raise Py4JError("how Ctrl-C ends a running Spark action")

    monkeypatch.setattr(Warehouse, "write_files", interrupt)
    with pytest.raises(Py4JError):
        run_refresh(spark, shop.source, target, fallback)
    assert not Path(fallback).exists()


def test_retries_transient_read_failure(spark, shop, target, fallback, monkeypatch):
    file = max((shop.folder / "raw_orders.parquet").iterdir())
    content = file.read_bytes()
    file.write_text("corrupted on purpose")
    monkeypatch.setattr(raw, "sleep", lambda seconds: file.write_bytes(content))
    assert not run_refresh(spark, shop.source, target, fallback).used_fallback
    assert get_table_row_counts(Warehouse(spark, target)) == {
        DIM_CUSTOMERS: 2,
        FCT_ORDERS: 3,
    }
