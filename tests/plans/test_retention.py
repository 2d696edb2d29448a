"""Tests for erasing the PII of dormant customers. All personal data here is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.functions.contacts import EMAIL_PLACEHOLDER
from ordermill.plans.load import customer_version_history, etl_full_refresh
from ordermill.plans.upkeep import (
    customer_dimension_diff,
    erase_dormant_customers,
    merge_order_feed,
)
from ordermill.plans.upkeep.retention import ERASURE_LOG
from ordermill.sources import files
from ordermill.warehouse import Warehouse
from tests.shop import customer, make_feed_message, add_sequence_numbers, order
from tests.support import to_multiset

PII_VALUES = {"Bram Oakes", "bram@shop.example", "5550101", "ring twice"}


@pytest.fixture
def source(shop):
    dormant_customer = customer(
        1,
        "2022-03-01",
        full_name="Bram Oakes",
        email="bram@shop.example",
        phone="555-0101",
    )
    other_customers = [
        customer(2, "2022-03-01"),
        customer(3, "soon"),
        customer(None, "2020-01-01"),
        customer(4, "2022-01-01"),
    ]
    orders = [
        order(1, 10.0, order_date="2022-12-31", note="ring twice"),
        order(2, -1.0, order_date="2023-01-01", customer_id=2),
        order(3, 2.5, order_date="2022-05-05", customer_id=2, note="gift"),
    ]
    return shop.add(
        raw_customers=add_sequence_numbers(
            "row_seq", [dormant_customer, *other_customers]
        ),
        raw_orders=orders,
    ).source


def find_pii_values(folder):
    tables = (
        pq.ParquetFile(file).read() for file in Path(folder).rglob("part-*.parquet")
    )
    return PII_VALUES & {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


def test_erasure_removes_pii_from_all_warehouse_files_and_is_idempotent(
    spark, source, target
):
    etl_full_refresh(spark, source, target)
    customer_version_history(spark, source, target)
    assert find_pii_values(target) == PII_VALUES

    result = to_multiset(erase_dormant_customers(spark, source, target))
    assert set(result) == {
        (1, None, EMAIL_PLACEHOLDER, None, date(2022, 12, 31), True, 1, 0, 10.0),
        (2, "Orla Finch", EMAIL_PLACEHOLDER, None, date(2023, 1, 1), False, 1, 1, 2.5),
        (3, "Orla Finch", EMAIL_PLACEHOLDER, None, None, False, 0, 0, 0.0),
        (4, None, EMAIL_PLACEHOLDER, None, date(2022, 1, 1), True, 0, 0, 0.0),
        (None, "Orla Finch", EMAIL_PLACEHOLDER, None, None, False, 0, 0, 0.0),
    }
    assert (find_pii_values(target), find_pii_values(source) | {"5550101"}) == (
        set(),
        PII_VALUES,
    )
    assert to_multiset(Warehouse(spark, target).read(ERASURE_LOG)) == {
        (1, date(2023, 1, 1)): 1,
        (4, date(2023, 1, 1)): 1,
    }

    paths_before_rerun = set(Path(target).rglob("*"))
    assert to_multiset(erase_dormant_customers(spark, source, target)) == result
    assert set(Path(target).rglob("*")) == paths_before_rerun


def test_folders_from_other_runs_are_logged_but_not_deleted(
    spark, source, target, monkeypatch, caplog
):
    etl_full_refresh(spark, source, target)
    monkeypatch.setattr(files, "_own_folders", {})
    result_df = erase_dormant_customers(
        spark, source, target, cutoff=date(2022, 12, 31)
    )
    assert set(to_multiset(result_df.filter("erased"), "customer_id")) == {(4,)}
    (unused_folder,) = Warehouse(spark, target).unused_folders()
    assert unused_folder in caplog.text


def test_merged_activity_prevents_erasure_and_later_merges_succeed(
    spark, shop, source, target
):
    shop.add(
        order_feed=[
            make_feed_message(1, 1, order(7, 3.0, order_date="2025-01-01")),
            make_feed_message(2, 2, order(3, 0.0)),
        ]
    )
    merge_order_feed(spark, source, target)
    customer_dimension_diff(spark, source, target)
    assert set(
        to_multiset(
            erase_dormant_customers(spark, source, target).filter("erased"),
            "customer_id",
        )
    ) == {(4,)}

    shop.add(customer_feed=[make_feed_message(1, 30, customer(9))])
    assert set(
        to_multiset(
            customer_dimension_diff(spark, source, target), "customer_id", "change_type"
        )
    ) == {(9, "inserted")}
    assert set(
        to_multiset(merge_order_feed(spark, source, target), "order_id", "note")
    ) == {(1, "ring twice"), (7, None)}


def test_table_rewrite_preserves_bucketing_and_tombstones(
    spark, shop, source, target, no_broadcast
):
    shop.add(order_feed=[make_feed_message(1, 5, order(3, 0.0, customer_id=2))])
    merge_order_feed(spark, source, target)
    erase_dormant_customers(spark, source, target)
    assert Warehouse(spark, target).snapshot().table("fct_orders").buckets
    assert not find_pii_values(target)

    shop.add(
        order_feed=[make_feed_message(2, 30, order(3, 9.0, customer_id=2), changed=1)]
    )
    assert to_multiset(merge_order_feed(spark, source, target), "order_id", "note") == {
        (1, None): 1
    }
