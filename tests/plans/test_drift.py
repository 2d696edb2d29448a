import math
from datetime import date

from ordermill.plans.quality import detect_order_drift
from tests.shop import make_feed_message, order
from tests.support import to_multiset


def test_reports_new_missing_and_drifted_currencies(spark, shop):
    baseline_orders = [order(1, amount) for amount in (1.0, 2.0, 2.0, 4.0)] + [
        order(2, 10.0, " eur")
    ] * 12
    invalid_orders = [
        order(3, amount, "CHF") for amount in (0.0, math.nan, math.inf, None)
    ]
    day1_orders = [
        order(4, 2.0),
        order(4, 3.0),
        order(5, 7.0, "\t"),
        order(5, 7.0, None),
        *[order(6, 11.0, "EUR")] * 6,
    ]
    day1_messages = [
        make_feed_message(i, 23.9, record)
        for i, record in enumerate(day1_orders + invalid_orders)
    ]
    later_messages = [
        make_feed_message(50, 24, order(7, 4.0)),
        make_feed_message(51, 48, invalid_orders[0]),
    ]
    shop.add(
        raw_orders=baseline_orders + invalid_orders,
        order_feed=[*day1_messages, day1_messages[0], *later_messages],
    )

    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    assert set(to_multiset(detect_order_drift(spark, shop.source))) == {
        (day1, "USD", 4, 2, 0.25, 0.2, 0.25, False),
        # The Kolmogorov-Smirnov critical value is 1.95 * sqrt(1/12 + 1/6) = 0.975.
        (day1, "EUR", 12, 6, 0.75, 0.6, 1.0, True),
        (day1, None, 0, 2, 0.0, 0.2, None, True),
        # The empirical CDFs differ most just below the batch's only amount.
        (day2, "USD", 4, 1, 0.25, 1.0, 0.75, False),
        (day2, "EUR", 12, 0, 0.75, 0.0, None, False),
    }


def test_all_currencies_are_new_without_baseline(spark, shop):
    shop.add(order_feed=[make_feed_message(1, 0, order(1, 5.0))])
    assert to_multiset(detect_order_drift(spark, shop.source)) == {
        (date(2025, 1, 1), "USD", 0, 1, None, 1.0, None, True): 1
    }
