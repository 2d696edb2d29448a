"""Boundary tests for the jobs' business rules, with hand-calculated expected results."""

import math
from collections import Counter
from datetime import date

from ordermill.plans import quality, rates, reports
from tests.shop import ORDER_EXPORT_HEADER, customer, add_sequence_numbers, order, rate
from tests.support import to_multiset


def make_orders_on_dates(*purchases):
    return [
        order(0, 1.0, order_date=day, customer_id=customer_id)
        for customer_id, day in purchases
    ]


def test_rate_gaps_end_day_before_next_valid_quote(spark, shop):
    quotes = [
        rate("EUR", 1.1, "2022-01-01"),
        rate("EUR", 0.0, "2022-01-02"),
        rate("EUR", 1.1, "2022-01-04"),
    ]
    purchases = [(1.25, "2022-01-02"), (2.5, "2022-01-03"), (9.0, "2022-01-04")]
    shop.add(
        exchange_rates=quotes,
        raw_orders=[order(1, amount, " eur", day) for amount, day in purchases],
    )
    assert set(to_multiset(rates.rate_gaps(spark, shop.source))) == {
        ("EUR", date(2022, 1, 2), date(2022, 1, 3), 2, 2, 3.75),
        ("EUR", date(2022, 1, 5), date(2024, 12, 31), 1092, 0, 0.0),
    }


def test_rate_spikes_are_above_double_or_below_half_of_seven_quote_median(spark, shop):
    values = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 9.0, 2.0, 0.5, 2.01, 0.49]
    shop.add(
        exchange_rates=[
            rate("EUR", value, f"2024-03-{day:02d}")
            for day, value in enumerate(values, 1)
        ]
    )
    shop.add(
        raw_orders=[
            order(1, 5.0, "EUR", "2024-03-10"),
            order(2, 0.0, "EUR", "2024-03-10"),
        ]
    )
    expected = {
        ("EUR", date(2024, 3, 10), 2.01, 1.0, 1),
        ("EUR", date(2024, 3, 11), 0.49, 1.0, 0),
    }
    assert set(to_multiset(rates.rate_spikes(spark, shop.source))) == expected


def test_rate_conflicts_count_nan_quotes(spark, shop):
    shop.add(
        exchange_rates=[
            rate("EUR", 1.1),
            rate("eur ", 1.2),
            rate("EUR", math.nan),
            rate("JPY", 0.01),
        ]
    )
    shop.add(
        raw_orders=[order(1, 5.0, "EUR"), order(1, 5.0, "EUR"), order(2, -5.0, "EUR")]
    )
    assert list(to_multiset(rates.rate_conflicts(spark, shop.source))) == [
        ("EUR", "2024-03-04", 3, 1.1, 1.2, 2, 4)
    ]


def test_constant_currency_revenue_rounds_after_monthly_aggregation(spark, shop):
    shop.add(
        exchange_rates=[
            rate("EUR", 1.005, "2023-12-31"),
            rate("EUR", 1.115),
            rate("JPY", 0.01),
        ]
    )
    shop.add(
        raw_orders=[*[order(1, 1.0, "EUR")] * 3, order(2, 100.0, "JPY"), order(3, 7.0)]
    )
    expected = {
        ("2024-03", "EUR", 3.0, 3.36, 3.02, 0.34),
        ("2024-03", "JPY", 100.0, 1.0, None, None),
    }
    assert (
        set(to_multiset(rates.constant_currency_revenue(spark, shop.source)))
        == expected
    )


def test_infinite_amount_without_last_known_rate_is_unchanged(spark, shop):
    shop.add(raw_orders=[order(1, math.inf)])
    assert (
        rates.convert_orders_last_known_rate(spark, shop.source).first().usd_amount
        == math.inf
    )


def test_tied_values_can_span_deciles(spark, shop):
    shop.add(
        raw_customers=add_sequence_numbers(
            "row_seq", [customer(customer_id) for customer_id in range(4)]
        )
    )
    shop.add(
        raw_orders=[
            order(i, amount, customer_id=i) for i, amount in enumerate([6.0, 2.0, 2.0])
        ]
    )
    expected = {
        (1, 1, 6, 6, 6, 0.6),
        (3, 1, 2, 2, 2, 0.8),
        (6, 1, 2, 2, 2, 1),
        (8, 1, 0, 0, 0, 1),
    }
    assert set(to_multiset(reports.clv_deciles(spark, shop.source))) == expected


def test_rollup_counts_distinct_customers_and_rounds_each_level(spark, shop):
    shop.add(
        raw_orders=[
            order(1, 1.005, status=" Paid"),
            order(2, 1.005),
            order(3, 1.0, customer_id=None),
        ]
    )
    rollup_df = reports.revenue_rollup(spark, shop.source)
    assert rollup_df.count() == 12
    actual = to_multiset(
        rollup_df.filter("NOT by_month AND NOT by_currency"),
        "by_status",
        *rollup_df.columns[-4:],
    )
    assert set(actual) == {
        (True, "paid", 1, 1, 1.01),
        (True, None, 2, 1, 2.01),
        (False, None, 3, 1, 3.01),
    }


def test_customer_movements_use_history_before_reporting_period(spark, shop):
    shop.add(
        raw_orders=make_orders_on_dates(
            (1, "2021-12-31"), (1, "2022-01-01"), (2, "2022-01-31"), (2, "2022-03-01")
        )
    )
    actual = sorted(to_multiset(reports.monthly_customer_movements(spark, shop.source)))
    assert len(actual) == 36
    assert [row[1:] for row in actual[:4]] == [
        (2, 1, 1, 0, 0),
        (0, 0, 0, 0, 2),
        (1, 0, 0, 1, 0),
        (0, 0, 0, 0, 1),
    ]


def test_censored_customer_is_at_risk_through_censoring_day(spark, shop):
    repeat_purchases = [
        (1, "2024-01-01"),
        (1, "2024-01-01"),
        (1, "2024-01-03"),
        (2, "2024-01-01"),
        (2, "2024-01-06"),
    ]
    shop.add(
        raw_orders=make_orders_on_dates(
            *repeat_purchases, (3, "2024-12-29"), (3, "2025-01-01"), (4, "2024-01-01")
        )
    )
    expected = {(2024, 2, 4, 1, 0.75), (2024, 5, 2, 1, 0.375)}
    assert (
        set(to_multiset(reports.repeat_purchase_survival(spark, shop.source)))
        == expected
    )


def test_outliers_strictly_exceed_twenty_times_median_with_no_upper_bound(spark, shop):
    amounts = [*[0.57] * 4, 11.4, 11.4001, 1e15, math.inf]
    orders_below_min_count = [
        order(2, amount, customer_id=2) for amount in (1.0, 1.0, 1.0, 900.0)
    ]
    shop.add(
        raw_orders=[*(order(1, amount) for amount in amounts), *orders_below_min_count]
    )
    actual = to_multiset(
        quality.order_amount_outliers(spark, shop.source),
        "total_amount",
        "median_amount",
    )
    assert actual == Counter([(11.4001, 0.57), (1e15, 0.57), (math.inf, 0.57)])


def test_duplicate_order_comparison_is_null_and_nan_safe(spark, shop):
    duplicates = [order(1, math.nan), order(None, 1.0)] * 2
    shop.add(
        raw_orders=[*duplicates, order(2, 1.0), order(2, 1.0, status=""), order(3, 1.0)]
    )
    expected = {(1, 2, 1, False, False, False), (2, 2, 2, False, True, False)}
    assert set(to_multiset(quality.duplicate_order_ids(spark, shop.source))) == expected


def test_store_orders_are_deduplicated_and_exclude_ids_in_raw_orders(spark, shop):
    lines = [
        ORDER_EXPORT_HEADER,
        "1,1,2024-03-04,99,USD,",
        *["2,1,2024-03-04,3,EUR,"] * 2,
        "3,1,2024-03-04,-4,USD,",
        "broken",
    ]
    shop.add(
        raw_customers=[customer(1, row_seq=1)],
        raw_orders=[order(1, 10.0)],
        exchange_rates=[rate("EUR", 1.5)],
    )
    shop.add(
        order_export_lines=add_sequence_numbers(
            "line_id", [{"file_name": "a.csv", "line": line} for line in lines]
        )
    )
    result_df = reports.clv_with_store_orders(spark, shop.source)
    assert list(
        to_multiset(result_df, "lifetime_value_usd", *result_df.columns[-3:])
    ) == [(10.0, 1, 4.5, 14.5)]
