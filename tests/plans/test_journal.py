from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ordermill.plans.upkeep import journal, post_revenue_journal
from ordermill.plans.upkeep.sql import POST_REVENUE_JOURNAL_SQL
from ordermill.warehouse import Warehouse
from tests.shop import make_feed_message, order, rate
from tests.support import assert_matches_sql, to_multiset


def count_journal_entries(*entries):
    return Counter((date(2025, 1, day), *rest) for day, *rest in entries)


def test_journal_records_new_updated_and_reversed_orders(spark, shop):
    feed = [
        make_feed_message(1, 1, order(1, 4.0, "EUR")),
        make_feed_message(2, 2, order(2, 1.005, order_date="soon", customer_id=None)),
        make_feed_message(3, 25, order(1, 12.0, customer_id=2)),
        make_feed_message(4, 26, order(2, 0.0)),
        make_feed_message(5, 49, order(2, 99.0), changed=3),
        make_feed_message(6, 50, order(1, 12.0, customer_id=2, status="shipped")),
        make_feed_message(7, 51, order(None, 8.0)),
    ]
    shop.add(
        raw_orders=[order(1, 10.0)] * 2,
        exchange_rates=[rate("EUR", 1.5)] * 2,
        order_feed=feed + feed[:2],
    )
    assert to_multiset(
        post_revenue_journal(spark, shop.source)
    ) == count_journal_entries(
        (1, 1, 1, "2024-03", -8.0, 12.0),
        (1, 2, None, "undated", 1.01, 1.01),
        (2, 1, 1, "2024-03", -12.0, 0.0),
        (2, 1, 2, "2024-03", 12.0, 12.0),
        (2, 2, None, "undated", -1.01, 0.0),
    )


def test_posted_days_are_immutable_and_late_messages_carry_forward(spark, shop, target):
    shop.add(order_feed=[make_feed_message(1, 1, order(1, 5.0))])
    day1_entries = to_multiset(post_revenue_journal(spark, shop.source, target))
    version = Warehouse(spark, target).latest_version()

    shop.add(
        order_feed=[
            make_feed_message(1, 1, order(1, 5.0)),
            make_feed_message(2, 2, order(1, 7.0)),
        ]
    )
    assert (
        to_multiset(post_revenue_journal(spark, shop.source, target))
        == day1_entries
        == count_journal_entries((1, 1, 1, "2024-03", 5.0, 5.0))
    )
    assert Warehouse(spark, target).latest_version() == version

    shop.add(order_feed=[make_feed_message(3, 49, order(2, 3.0))])
    day3_entries = count_journal_entries(
        (3, 1, 1, "2024-03", 2.0, 7.0), (3, 2, 1, "2024-03", 3.0, 3.0)
    )
    assert (
        to_multiset(post_revenue_journal(spark, shop.source, target))
        == day1_entries + day3_entries
    )


def test_multi_pass_journal_without_broadcast_matches_sql(
    spark, odd_source, no_broadcast
):
    assert_matches_sql(
        post_revenue_journal(spark, odd_source, days_per_pass=2),
        POST_REVENUE_JOURNAL_SQL,
        odd_source,
    )


def test_large_opening_balances_are_written_once_with_hot_keys_unbucketed(
    spark, shop, target, no_broadcast
):
    regular_orders = [order(order_id, 1.0) for order_id in range(1, 80)]
    hot_key_orders = [
        order(0, 2.0, customer_id=customer_id) for customer_id in (None, *range(19))
    ]
    edge_case_orders = [
        order(1, 1.0),
        order(None, 5.0),
        order(2, None),
        order(3, 4.0, None, None),
    ]
    feed = [
        make_feed_message(1, 1, order(1, 7.0)),
        make_feed_message(2, 2, order(0, 2.0)),
        make_feed_message(3, 25, order(3, None)),
    ]
    shop.add(
        raw_orders=regular_orders + hot_key_orders + edge_case_orders,
        order_feed=feed * 2,
    )
    assert_matches_sql(
        post_revenue_journal(spark, shop.source, target),
        POST_REVENUE_JOURNAL_SQL,
        shop.source,
    )

    warehouse = Warehouse(spark, target)
    assert warehouse.unused_folders() == []
    bucketed_df, unbucketed_df = warehouse.scan_buckets(
        warehouse.snapshot(1).table(journal.BALANCES)
    )
    assert to_multiset(bucketed_df, "opening_usd") == {
        (Decimal(1),): 78,
        (Decimal(2),): 1,
        (Decimal(4),): 1,
    }
    assert to_multiset(unbucketed_df, "order_id") == {(0,): 20}


@pytest.mark.parametrize(("passes_per_scan", "scans"), [(4, 1), (2, 2)])
def test_balance_scan_is_reused_across_passes(
    spark,
    shop,
    target,
    no_broadcast,
    writes_reading,
    monkeypatch,
    passes_per_scan,
    scans,
):
    monkeypatch.setattr(journal, "PASSES_PER_SCAN", passes_per_scan, raising=False)
    feed = [
        make_feed_message(1, 1, order(1, 7.0)),
        make_feed_message(2, 5, order(2, None)),
        make_feed_message(3, 25, order(None, 8.0)),
        make_feed_message(4, 26, order(4, 1.0)),
        make_feed_message(5, 49, order(1, 9.0)),
        make_feed_message(6, 50, order(2, 99.0), changed=3),
        make_feed_message(7, 51, order(3, 6.0, order_date=None, customer_id=None)),
    ]
    initial_orders = [
        *[order(1, 1.0)] * 2,
        order(2, 3.0),
        order(3, 4.0, order_date=None, customer_id=None),
        order(None, 5.0),
    ]
    shop.add(raw_orders=initial_orders, order_feed=feed * 2)
    assert to_multiset(
        post_revenue_journal(spark, shop.source, target, days_per_pass=1)
    ) == count_journal_entries(
        (1, 1, 1, "2024-03", 5.0, 7.0),
        (1, 2, 1, "2024-03", -3.0, 0.0),
        (2, 4, 1, "2024-03", 1.0, 1.0),
        (3, 1, 1, "2024-03", 2.0, 9.0),
        (3, 3, None, "undated", 2.0, 6.0),
    )
    snapshot = Warehouse(spark, target).snapshot()
    assert snapshot.version == 4
    assert writes_reading(snapshot.table(journal.BALANCES).folders[0]) == scans


def test_journal_handles_empty_opening_balances(spark, shop, target, no_broadcast):
    shop.add(
        raw_orders=[order(None, 5.0), order(1, 0.0)],
        order_feed=[make_feed_message(1, 1, order(1, 7.0))],
    )
    assert to_multiset(
        post_revenue_journal(spark, shop.source, target)
    ) == count_journal_entries((1, 1, 1, "2024-03", 7.0, 7.0))
    assert not Warehouse(spark, target).snapshot().table(journal.BALANCES).buckets


def test_entries_that_fail_reconciliation_are_not_published(
    spark, shop, target, monkeypatch
):
    original_entries = journal._entries
    monkeypatch.setattr(
        journal, "_entries", lambda df: original_entries(df).filter("delta_usd > 0")
    )
    shop.add(
        raw_orders=[order(1, 10.0)],
        order_feed=[make_feed_message(1, 1, order(1, 10.0, customer_id=2))],
    )
    with pytest.raises(ValueError, match="order 1 by 10.00 dollars"):
        post_revenue_journal(spark, shop.source, target)
    assert journal.JOURNAL not in Warehouse(spark, target).snapshot()
