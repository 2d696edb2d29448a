"""Check for data leakage: changing holdout data must not affect predictions."""

from datetime import date

import pytest

from ordermill.plans import identity, predictions
from tests.shop import DENSE_DATES, generate_dirty_tables, order
from tests.support import to_multiset


def collect_predictions(df, value_col, *key_cols):
    return {row[1:]: row[0] for row in df.select(value_col, *key_cols).collect()}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (predictions.predict_customer_churn, ["churn_probability", "customer_id"]),
        (predictions.predict_customer_spend, ["predicted_usd", "customer_id"]),
        (
            predictions.forecast_daily_orders,
            ["forecast_orders", "currency_code", "order_day"],
        ),
    ],
)
def test_predictions_ignore_holdout_orders(spark, odd_source, shop, job, columns):
    holdout_orders = [
        order(i, 999.0, "CAD", "2024-11-01", customer_id=i) for i in range(80)
    ]
    actual = collect_predictions(
        job(
            spark,
            shop.add(**generate_dirty_tables()).add(raw_orders=holdout_orders).source,
        ),
        *columns
    )
    assert actual == pytest.approx(
        collect_predictions(job(spark, odd_source), *columns), rel=1e-6, abs=1e-9
    )


def test_currency_inference_ignores_holdout_labels(spark, odd_source, shop):
    orders = [
        (
            record | {"currency": "CAD"}
            if record["order_date"] in DENSE_DATES and record["currency"] == "EUR"
            else record
        )
        for record in generate_dirty_tables()["raw_orders"]
    ]
    sources = (odd_source, shop.add(raw_orders=orders).source)
    before_df, after_df = (
        predictions.infer_missing_currency(spark, source).drop("known_currency")
        for source in sources
    )
    assert to_multiset(after_df) == to_multiset(before_df)


def test_matching_ignores_holdout_labels_and_pair_order(spark, odd_source, shop):
    tables = generate_dirty_tables()
    for review in tables["match_reviews"]:
        review.update(
            left_customer_id=review["right_customer_id"],
            right_customer_id=review["left_customer_id"],
        )
        if review["reviewed_on"] >= date(2024, 11, 1):
            review["same_person"] = not review["same_person"]
    before, after = (
        collect_predictions(
            identity.match_duplicate_customers(spark, source),
            "match_probability",
            "review_id",
        )
        for source in (odd_source, shop.add(**tables).source)
    )
    assert after == pytest.approx(before, rel=1e-6)
