import random
from datetime import date, timedelta

import numpy as np
import pytest

from ordermill.plans import predictions
from ordermill.plans.load.sql import VALID_ORDERS_SQL
from tests.shop import order
from tests.support import assert_matches_sql


def test_currency_inference_beats_usd_baseline(spark, sample):
    result_df = predictions.infer_missing_currency(spark, sample)
    expected_sql = f"""
    SELECT order_id, customer_id, order_date, total_amount, currency_code AS known_currency
    FROM ({VALID_ORDERS_SQL}) WHERE currency_code IS NULL OR order_day >= DATE '2024-07-01'
    """
    assert_matches_sql(result_df.drop("predicted_currency"), expected_sql, sample)
    pdf = result_df.toPandas()
    assert pdf.predicted_currency.notna().all()
    pdf = pdf.dropna(subset="known_currency")
    assert (
        np.mean(pdf.known_currency == pdf.predicted_currency)
        >= np.mean(pdf.known_currency == "USD") + 0.15
    )


def test_currency_inference_uses_customer_history_and_falls_back_to_amount(spark, shop):
    profiles = [
        (1, "EUR", 40.0),
        (2, "JPY", 6000.0),
        (3, "USD", 40.0),
        (4, "USD", 40.0),
    ]
    labelled_orders = [
        order(0, amount, code, customer_id=customer_id)
        for customer_id, code, amount in profiles
    ] * 20
    cases = [(1, 41.0), (9, 41.0), (None, 6100.0)]
    unlabelled_orders = [
        order(i, amount, None, customer_id=customer_id)
        for i, (customer_id, amount) in enumerate(cases)
    ]
    result_df = predictions.infer_missing_currency(
        spark, shop.add(raw_orders=labelled_orders + unlabelled_orders).source
    )
    assert [
        row.predicted_currency for row in result_df.orderBy("order_id").collect()
    ] == ["EUR", "USD", "JPY"]


@pytest.mark.parametrize("history_days", [400, 545, 1035])
def test_forecast_captures_trend_and_weekly_and_yearly_seasonality(
    spark, shop, history_days
):
    rng, orders = np.random.default_rng(3), [
        order(0, 1.0, order_date=outlier_date)
        for outlier_date in ("1970-01-01", "2021-01-01")
    ]
    for offset in range(1035 - history_days, 1096):
        day = date(2022, 1, 1) + timedelta(days=offset)
        seasonal_factor = 1 + 0.8 * np.exp(
            -(((day.timetuple().tm_yday - 340) / 18) ** 2)
        )
        count = rng.poisson(
            (30 + offset / 10) * seasonal_factor * (1.3 if day.weekday() >= 5 else 1)
        )
        orders += [
            order(0, 1.0, "EUR" if i % 4 == 0 else None, str(day)) for i in range(count)
        ]
    pdf = predictions.forecast_daily_orders(
        spark, shop.add(raw_orders=orders).source
    ).toPandas()
    assert pdf.currency_code.value_counts().to_dict() == {"EUR": 61, "USD": 61}
    assert pdf.actual_orders.sum() == sum(
        record["order_date"] >= "2024-11" for record in orders
    )

    daily_pdf = pdf.groupby("order_day")[["forecast_orders", "actual_orders"]].sum()
    october_mean = (
        sum(record["order_date"].startswith("2024-10") for record in orders) / 31
    )
    assert (
        np.abs(daily_pdf.forecast_orders - daily_pdf.actual_orders).mean()
        <= 0.5 * np.abs(october_mean - daily_pdf.actual_orders).mean()
    )


def test_ranks_injected_anomalies_first_without_flagging_high_spenders(spark, shop):
    rng = random.Random(8)
    baselines = {
        customer_id: rng.lognormvariate(4, 1) for customer_id in range(1, 60)
    } | {60: 5000.0}
    normal_orders = [
        order(
            0, round(baseline * rng.lognormvariate(0, 0.3), 2), customer_id=customer_id
        )
        for customer_id, baseline in baselines.items()
        for _ in range(15)
    ]
    anomalous_orders = [
        order(1, baselines[1] * 100, customer_id=1),
        order(2, baselines[2] / 30, customer_id=2),
    ]
    result_df = predictions.learned_order_anomalies(
        spark, shop.add(raw_orders=normal_orders + anomalous_orders).source
    )
    expected = [(1, 1, "amount_too_high"), (2, 2, "amount_too_low")]
    assert [
        (row.anomaly_rank, row.order_id, row.reason) for row in result_df.collect()
    ] == expected
