import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.operators.lifetime_value import compute_lifetime_values
from ordermill.operators.orders import (
    clean_orders,
    explain_conversion,
    filter_invalid_orders,
    find_invalid_orders,
)
from ordermill.operators.rates import convert_at_last_known_rate
from tests.shop import customer, order, rate
from tests.support import to_multiset, create_raw_df

RATES = [
    rate("EUR", 1.08),
    rate("JPY", 0.0066),
    rate(" chf\t", 1.13),
    rate("USD", 2.0),
    rate("SEK", math.nan),
]


def apply_exchange_rates(spark, transform, orders, rates=RATES):
    return transform(
        create_raw_df(spark, "raw_orders", orders),
        create_raw_df(spark, "exchange_rates", rates),
    )


def test_only_positive_amounts_are_valid(spark):
    df = create_raw_df(
        spark,
        "raw_orders",
        [order(i, x) for i, x in enumerate([80.0, -3.0, 0.0, 0.01, None, math.nan])],
    )
    assert set(to_multiset(filter_invalid_orders(df), "order_id")) == {(0,), (3,)}
    reasons = {
        1: "negative_amount",
        2: "zero_amount",
        4: "missing_amount",
        5: "missing_amount",
    }
    assert set(to_multiset(find_invalid_orders(df), "order_id", "reason")) == set(
        reasons.items()
    )


@pytest.mark.parametrize(
    ("booked", "usd", "outcome"),
    [
        (order(1, 300.0, "EUR"), 324.0, "converted"),
        (order(1, 25000.0, "JPY"), 165.0, "converted"),
        (order(1, 100.0, "\u00a0Chf"), 113.0, "converted"),
        (order(1, 12.3456, "usd"), 12.3456, "usd"),
        (order(1, 12.3456, None), 12.3456, "no_currency"),
        (order(1, 12.3456, "\t"), 12.3456, "no_currency"),
        (order(1, 40.0, "EUR", "2024-03-05"), 40.0, "no_rate"),
        (order(1, 40.0, "EUR", "2024-03-04 "), 40.0, "no_rate"),
        (order(1, 40.0, "SEK"), 40.0, "no_rate"),
    ],
)
def test_conversion_returns_usd_amount_and_outcome(spark, booked, usd, outcome):
    assert to_multiset(
        apply_exchange_rates(spark, explain_conversion, [booked]),
        "usd_amount",
        "outcome",
    ) == {(usd, outcome): 1}


def test_amounts_are_treated_as_usd_when_rates_are_empty(spark):
    facts_df = apply_exchange_rates(
        spark, clean_orders, [order(1, 60.0, "EUR"), order(2, -1.0)], rates=[]
    )
    assert to_multiset(facts_df, "order_id", "usd_amount") == {(1, 60.0): 1}


def test_duplicate_daily_rates_fan_out_orders(spark):
    facts_df = apply_exchange_rates(
        spark,
        clean_orders,
        [order(1, 10.0, "EUR"), order(2, 10.0)],
        [*RATES, rate("eur", 2.0), RATES[3]],
    )
    assert to_multiset(facts_df, "order_id", "usd_amount") == {
        (1, 10.8): 1,
        (1, 20.0): 1,
        (2, 10.0): 2,
    }


def test_missing_dates_and_currencies_match_no_rate(spark):
    rates = [rate("EUR", 2.0, None), rate(None, 3.0), rate("", 4.0), rate(" ", 5.0)]
    orders = [
        order(1, 10.0, "EUR", None),
        order(2, 10.0, None),
        order(3, 10.0, ""),
        order(4, 10.0, "none"),
    ]
    assert to_multiset(
        apply_exchange_rates(spark, clean_orders, orders, rates), "usd_amount"
    ) == {(10.0,): 4}


def test_extra_columns_are_preserved_when_names_collide_with_rate_columns(spark):
    extra_columns = {
        "rate_to_usd": F.lit("own"),
        "rate_date": F.lit(1),
        "ship.to": F.lit("x"),
    }
    orders_df = create_raw_df(spark, "raw_orders", [order(1, 10.0, "EUR")]).withColumns(
        extra_columns
    )
    facts_df = clean_orders(orders_df, create_raw_df(spark, "exchange_rates", RATES))
    assert facts_df.columns == [*orders_df.columns, "usd_amount"]
    assert list(to_multiset(facts_df, *extra_columns, "usd_amount")) == [
        ("own", 1, "x", 10.8)
    ]


def test_empty_orders_produce_empty_facts_with_full_schema(spark):
    facts_df = apply_exchange_rates(spark, clean_orders, [])
    assert facts_df.isEmpty()
    assert facts_df.dtypes[-1] == ("usd_amount", "double")


def test_last_known_rate_ignores_future_and_invalid_quotes(spark):
    rates = [
        rate("EUR", 3.0),
        rate("EUR", 2.0),
        rate("EUR", 0.0, "2024-03-06"),
        rate("EUR", 5.0, "2024-03-09"),
    ]
    days = ["2024-03-03", "2024-03-04", "2024-03-08", "2099-01-01", "2024-03-32"]
    result_df = apply_exchange_rates(
        spark,
        convert_at_last_known_rate,
        [order(i, 1.0, "EUR", day) for i, day in enumerate(days)],
        rates,
    )
    first_date = date(2024, 3, 4)
    last_date = date(2024, 3, 9)
    expected = [
        (0, 1.0, None),
        (1, 2.0, first_date),
        (2, 2.0, first_date),
        (3, 5.0, last_date),
        (4, 1.0, None),
    ]
    assert to_multiset(result_df, "order_id", "usd_amount", "quote_date") == Counter(
        expected
    )


def test_outlier_quote_dates_are_used_without_inflating_lookup(spark):
    rates = [
        rate("EUR", 7.0, "1700-01-01"),
        rate("EUR", 2.0),
        rate("EUR", 9.0, "9999-12-30"),
    ]
    days = ["2024-03-03", "2024-03-04", "5000-01-01", "9999-12-31"]
    result_df = apply_exchange_rates(
        spark,
        convert_at_last_known_rate,
        [order(i, 1.0, "EUR", day) for i, day in enumerate(days)],
        rates,
    )
    assert to_multiset(result_df, "order_id", "usd_amount") == Counter(
        enumerate([7.0, 2.0, 2.0, 9.0])
    )
    assert spark.read.parquet(*result_df.inputFiles()).count() < 10


def test_lifetime_value_keeps_customers_without_orders_and_drops_orphans(spark):
    customers_df = create_raw_df(
        spark, "raw_customers", [customer(1), customer(2, "junk"), customer(None)]
    )
    orders = [
        order(1, 0.0025),
        order(None, 0.0025),
        order(2, 5.0, customer_id=99),
        order(3, 5.0, customer_id=None),
    ]
    report_df = compute_lifetime_values(
        customers_df, apply_exchange_rates(spark, clean_orders, orders)
    ).drop("full_name")
    assert to_multiset(report_df) == Counter(
        [(1, 1, 0.01, "2023-01"), (2, 0, 0.0, None), (None, 0, 0.0, "2023-01")]
    )
