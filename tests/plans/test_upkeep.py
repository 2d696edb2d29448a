from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.plans import load, reports, upkeep
from ordermill.plans.access import compact_tables
from ordermill.plans.cleaned import DIM_CUSTOMERS, FCT_ORDERS
from ordermill.plans.upkeep.lifetime_value import CLV_REPORT, CUSTOMER_TOTALS
from ordermill.plans.upkeep.orders import FACTS_BY_MONTH
from ordermill.plans.upkeep.sql import RESTATED_FACTS_SQL
from ordermill.warehouse import Load, Warehouse
from tests.shop import (
    Shop,
    feed_timestamp,
    customer,
    make_feed_message,
    add_sequence_numbers,
    generate_dirty_tables,
    order,
    rate,
)
from tests.support import Stopped, assert_matches_sql, to_multiset, get_reference_sql

FEEDS = ("customer_feed", "order_feed", "rate_feed")
MERGE_JOBS = [
    upkeep.merge_customer_feed,
    upkeep.merge_order_feed,
    upkeep.refresh_clv_incrementally,
]


@pytest.mark.parametrize("job", [*MERGE_JOBS, upkeep.restate_orders_for_new_rates])
def test_a_feed_applied_in_parts_and_replayed_ends_as_if_applied_once(
    spark, shop, target, job
):
    tables = generate_dirty_tables(seed=2)
    job(
        spark,
        shop.add(**tables | {feed: tables[feed][::2] for feed in FEEDS}).source,
        target,
    )
    job(spark, shop.add(**{feed: tables[feed][1::2] for feed in FEEDS}).source, target)
    version = Warehouse(spark, target).latest_version()
    assert_matches_sql(
        job(spark, shop.source, target), get_reference_sql(job.__name__), shop.source
    )
    assert Warehouse(spark, target).latest_version() == version


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_a_stopped_merge_shows_whole_days_and_resumes(
    spark, odd_source, tmp_path, target, monkeypatch, job
):
    record = Load.record

    def stop_on_the_third_day(self, batch, mark):
        if batch.endswith("2025-01-03"):
            raise Stopped
        record(self, batch, mark)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Load, "record", stop_on_the_third_day)
        job(spark, odd_source, target)

    tables = generate_dirty_tables()
    early = {
        feed: [row for row in tables[feed] if row["received_at"] < feed_timestamp(48)]
        for feed in FEEDS
    }
    two_days = Shop(tmp_path / "early").add(**tables | early).source
    assert_matches_sql(
        job(spark, odd_source, target, through=date(2025, 1, 2)),
        get_reference_sql(job.__name__),
        two_days,
    )
    assert_matches_sql(
        job(spark, odd_source, target), get_reference_sql(job.__name__), odd_source
    )


@pytest.mark.parametrize(
    "job",
    [*MERGE_JOBS, upkeep.restate_orders_for_new_rates, upkeep.customer_dimension_diff],
)
def test_merges_into_tables_that_are_too_large_to_broadcast(
    spark, odd_source, no_broadcast, job
):
    assert_matches_sql(
        job(spark, odd_source), get_reference_sql(job.__name__), odd_source
    )


def test_a_stop_in_a_later_pass_keeps_the_earlier_days(
    spark, shop, target, monkeypatch
):
    feed = [make_feed_message(day, 24 * day, order(day, 1.0)) for day in range(3)]
    shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1)]), order_feed=feed
    )
    merge_orders = upkeep.lifetime_value.merge_orders
    passes = []

    def stop_in_the_second_pass(load, table, messages, rates):
        passes.append(sorted(row.message_id for row in messages.collect()))
        if len(passes) == 2:
            raise Stopped
        return merge_orders(load, table, messages, rates)

    monkeypatch.setattr(upkeep.lifetime_value, "merge_orders", stop_in_the_second_pass)
    with pytest.raises(Stopped):
        upkeep.refresh_clv_incrementally(spark, shop.source, target, days_per_pass=2)
    assert Warehouse(spark, target).read("clv_report").first().lifetime_value_usd == 2
    assert (
        upkeep.refresh_clv_incrementally(spark, shop.source, target)
        .first()
        .lifetime_value_usd
        == 3
    )
    assert passes == [[0, 1], [2], [2]]


def test_each_pass_of_the_report_scans_the_buckets_of_each_table_once(
    spark, shop, target, no_broadcast, writes_reading
):
    shop.add(
        raw_customers=add_sequence_numbers(
            "row_seq",
            [customer(1), customer(1), customer(2, full_name=None), customer(None)],
        ),
        raw_orders=[
            *[order(1, 5.0)] * 2,
            order(None, 2.0),
            order(2, 3.0, customer_id=8),
            order(3, 4.0, customer_id=2),
        ],
        customer_feed=[
            make_feed_message(1, 0, customer(1, "2020-01-01", full_name="Outdated")),
            *[make_feed_message(2, 1, customer(None, full_name=""))] * 2,
            make_feed_message(3, 24, customer(8, None)),
            make_feed_message(4, 25, customer(None, "2020-01-01")),
        ],
        order_feed=[
            *[make_feed_message(1, 0, order(1, 6.0, customer_id=2))] * 2,
            make_feed_message(2, 24, order(3, 4.0, customer_id=None)),
            make_feed_message(3, 25, order(None, 9.0)),
        ],
    )
    assert to_multiset(
        upkeep.refresh_clv_incrementally(spark, shop.source, target, days_per_pass=1)
    ) == {
        (1, "Orla Finch", 0, 2.0, "2023-01"): 1,
        (2, None, 1, 6.0, "2023-01"): 1,
        (8, "Orla Finch", 1, 3.0, None): 1,
        (None, "", 0, 0.0, "2023-01"): 1,
    }
    tables = Warehouse(spark, target).snapshot().tables
    scans = {
        name: writes_reading(table.folders[0])
        for name, table in tables.items()
        if table.buckets
    }
    assert scans == {DIM_CUSTOMERS: 2, FCT_ORDERS: 2, CUSTOMER_TOTALS: 2, CLV_REPORT: 0}


def test_the_first_run_of_the_report_writes_each_large_table_once(
    spark, shop, target, no_broadcast
):
    usual = [order(number, 1.0) for number in range(1, 80)]
    hot = [order(0, 2.0, customer_id=2)] * 20
    shop.add(
        raw_customers=add_sequence_numbers(
            "row_seq",
            [customer(1), customer(1), customer(2, full_name=None), customer(None)],
        ),
        raw_orders=[
            *usual,
            *hot,
            order(1, 1.0),
            order(None, 5.0),
            order(80, None),
            order(81, 4.0, customer_id=None),
        ],
        order_feed=[make_feed_message(1, 0, order(0, 3.0, customer_id=2))] * 2,
    )
    found = upkeep.refresh_clv_incrementally(spark, shop.source, target)
    assert_matches_sql(
        found, get_reference_sql("refresh_clv_incrementally"), shop.source
    )

    warehouse = Warehouse(spark, target)
    tables = warehouse.snapshot().tables
    assert warehouse.unused_folders() == []
    assert all(table.buckets for table in tables.values())
    assert to_multiset(warehouse.scan_buckets(tables[FCT_ORDERS])[1], "order_id") == {
        (0,): 20,
        (None,): 1,
    }


def test_the_report_can_start_from_an_empty_extract(spark, shop, no_broadcast):
    shop.add(
        customer_feed=[make_feed_message(1, 0, customer(1))],
        order_feed=[make_feed_message(1, 0, order(1, 7.0))],
    )
    assert to_multiset(upkeep.refresh_clv_incrementally(spark, shop.source)) == {
        (1, "Orla Finch", 1, 7.0, "2023-01"): 1
    }


def test_awkward_source_columns_keep_their_values_and_change_no_total(
    spark, shop, target
):
    extra = {
        "_deleted": True,
        "_batch": 7,
        "_rate": 0.5,
        "currency_code": "own",
        "rate_date": "own",
        "copies": 9,
    }
    shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1)]),
        raw_orders=[order(1, 10.0, "EUR")],
    )
    shop.add(
        order_feed=[make_feed_message(1, 0, order(2, 5.0))],
        rate_feed=[make_feed_message(1, 0, rate("EUR", 2.0))],
    )
    later_file = max((shop.folder / "raw_orders.parquet").iterdir())
    rows = pq.read_table(later_file)
    for name, value in extra.items():
        rows = rows.append_column(name, pa.array([value]))
    pq.write_table(rows, later_file)

    totals = {
        load.etl_full_refresh: 10,
        upkeep.merge_order_feed: 15,
        upkeep.restate_orders_for_new_rates: 25,
    }
    for job, total in totals.items():
        job(spark, shop.source, target)
        assert reports.clv_report(spark, target).first().lifetime_value_usd == total
        assert (
            Warehouse(spark, target)
            .read(FCT_ORDERS)
            .filter("order_id = 1")
            .select(*extra)
            .first()
            .asDict()
            == extra
        )


def test_an_older_message_does_not_revive_a_deleted_order(spark, shop, target):
    shop.add(
        raw_orders=[order(1, 5.0), order(2, 6.0)],
        order_feed=[make_feed_message(1, 10, order(1, 0.0))],
    )
    upkeep.merge_order_feed(spark, shop.source, target)
    shop.add(order_feed=[make_feed_message(2, 30, order(1, 7.0), changed=9)])
    assert list(
        to_multiset(upkeep.merge_order_feed(spark, shop.source, target), "order_id")
    ) == [(2,)]


def test_the_report_notices_that_another_job_changed_the_facts(spark, shop, target):
    shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1)]),
        raw_orders=[order(1, 10.0, "EUR")],
    )
    upkeep.refresh_clv_incrementally(spark, shop.source, target)
    upkeep.restate_orders_for_new_rates(
        spark,
        shop.add(rate_feed=[make_feed_message(1, 0, rate("EUR", 2.0))]).source,
        target,
    )
    shop.add(order_feed=[make_feed_message(1, 5, order(2, 1.0, "EUR"))])
    assert (
        upkeep.refresh_clv_incrementally(spark, shop.source, target)
        .first()
        .lifetime_value_usd
        == 22.0
    )


def test_compacting_between_days_forgets_nothing_and_rebuilds_nothing(
    spark, odd_source, target
):
    upkeep.refresh_clv_incrementally(
        spark, odd_source, target, through=date(2025, 1, 2)
    )
    report = Warehouse(spark, target).snapshot().table("clv_report")
    compact_tables(spark, target)
    assert Warehouse(spark, target).snapshot().table(FCT_ORDERS).is_compact
    found = upkeep.refresh_clv_incrementally(spark, odd_source, target)
    assert_matches_sql(
        found, get_reference_sql("refresh_clv_incrementally"), odd_source
    )
    assert (
        Warehouse(spark, target).snapshot().table("clv_report").folders
        == report.folders
    )


def test_a_full_refresh_makes_the_feed_pending_again(spark, odd_source, target):
    upkeep.merge_order_feed(spark, odd_source, target)
    load.etl_full_refresh(spark, odd_source, target)
    assert_matches_sql(
        upkeep.merge_order_feed(spark, odd_source, target),
        get_reference_sql("merge_order_feed"),
        odd_source,
    )


def test_restated_facts_equal_cleaning_under_the_amended_rates(
    spark, odd_source, target
):
    upkeep.restate_orders_for_new_rates(spark, odd_source, target)
    assert_matches_sql(
        Warehouse(spark, target).read(FCT_ORDERS), RESTATED_FACTS_SQL, odd_source
    )


def test_each_change_set_starts_where_the_last_one_ended(spark, shop, target):
    edits = [
        customer(1, full_name="Renamed"),
        customer(2),
        customer(1, full_name="Renamed"),
    ]
    feed = [
        make_feed_message(number, 20 * number + 10, edit)
        for number, edit in enumerate(edits)
    ]
    shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1)]), customer_feed=feed
    )

    def changes(through=None):
        found = upkeep.customer_dimension_diff(spark, shop.source, target, through)
        return list(to_multiset(found, "customer_id", "change_type", "changed_columns"))

    assert changes(date(2025, 1, 1)) == [(1, "updated", "full_name")]
    assert changes() == changes() == [(2, "inserted", None)]


def test_orphans_stay_in_the_facts_and_missing_customers_are_listed(
    spark, shop, target
):
    orders = [order(1, 1.0, customer_id=customer_id) for customer_id in (8, 9, None)]
    shop.add(raw_orders=orders, customer_feed=[make_feed_message(1, 0, customer(8))])
    upkeep.resolve_orphan_orders(spark, shop.source, target)
    assert Warehouse(spark, target).read(FCT_ORDERS).count() == 3
    assert list(to_multiset(Warehouse(spark, target).read("missing_customers"))) == [
        (9, 1, 1.0)
    ]


def test_a_backfill_replaces_only_the_files_of_its_months(spark, odd_source, target):
    first = to_multiset(
        upkeep.backfill_order_months(spark, odd_source, target, ["2024-12", "undated"])
    )
    before = set(Warehouse(spark, target).read(FACTS_BY_MONTH).inputFiles())
    assert (
        to_multiset(
            upkeep.backfill_order_months(
                spark, odd_source, target, ["2024-12", "undated"]
            )
        )
        == first
    )
    replaced = before - set(Warehouse(spark, target).read(FACTS_BY_MONTH).inputFiles())
    assert {path.split("/")[-2].partition("=")[2] for path in replaced} == {
        "2024-12",
        "undated",
    }


def test_a_backfill_refuses_what_is_not_a_month(spark, shop):
    with pytest.raises(ValueError, match="yyyy-MM"):
        upkeep.backfill_order_months(spark, shop.source, months=["2024-13"])
