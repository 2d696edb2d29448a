"""Validate the customer models against brute-force references, simulations and a holdout period."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from ordermill.functions.dates import date_to_month_index
from ordermill.models.evaluation import evaluate_classification
from ordermill.models.likelihood import log_gamma
from ordermill.models.purchases import DAYS_PER_YEAR, PurchaseModel
from ordermill.models.spend import SpendModel
from ordermill.plans import identity, predictions
from ordermill.plans.rates.sql import CONVERT_ORDERS_LAST_KNOWN_RATE_SQL
from ordermill.plans.reports.sql import PURCHASES_SQL, RFM_SCORES_SQL
from ordermill.sources.literals import create_small_dataframe
from tests.support import assert_matches_sql, evaluate, run_sql

OUTCOMES_SQL = f"""
SELECT customer_id, max(order_day) <= DATE '2024-06-30' AS churned,
       round(coalesce(sum(usd) FILTER (order_day > DATE '2024-06-30'), 0), 2)::DOUBLE AS actual_usd
FROM ({PURCHASES_SQL}) GROUP BY customer_id HAVING min(order_day) <= DATE '2024-06-30'
"""
HISTORIES_SQL = f"""
SELECT customer_id, count(DISTINCT order_day) - 1 AS repeat_days, max(order_day) - min(order_day) AS last_day,
       DATE '2024-12-31' - min(order_day) AS age_days
FROM ({PURCHASES_SQL}) GROUP BY customer_id
"""


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_churn_model_beats_constant_baseline_on_holdout(spark, sample):
    result_df = predictions.predict_customer_churn(spark, sample)
    assert_matches_sql(
        result_df.drop("churn_probability"),
        f"SELECT customer_id, churned FROM ({OUTCOMES_SQL})",
        sample,
    )
    pdf = result_df.toPandas()
    auc = area_under_curve(pdf.churn_probability, pdf.churned)
    brier = np.mean((pdf.churn_probability - pdf.churned) ** 2)
    assert auc >= 0.85
    assert brier <= 0.65 * np.var(pdf.churned)
    metrics = evaluate_classification(result_df, "churn_probability", "churned")
    assert metrics == pytest.approx(
        (len(pdf), auc, brier, np.var(pdf.churned)), abs=1e-3
    )


def test_spend_model_beats_constant_baseline_on_holdout(spark, sample):
    result_df = predictions.predict_customer_spend(spark, sample)
    assert_matches_sql(
        result_df.drop("predicted_usd"),
        f"SELECT customer_id, actual_usd FROM ({OUTCOMES_SQL})",
        sample,
    )
    predicted, actual = np.log1p(
        result_df.toPandas()[["predicted_usd", "actual_usd"]].to_numpy()
    ).T
    assert predicted.min() >= 0
    assert np.sqrt(np.mean((predicted - actual) ** 2)) <= 0.8 * actual.std()


def test_segments_are_compact_and_ordered_by_monetary_value(spark, sample):
    result_df = predictions.customer_value_segments(spark, sample)
    rfm_sql = f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({RFM_SCORES_SQL})"
    assert_matches_sql(result_df.drop("segment"), rfm_sql, sample)
    pdf = result_df.toPandas()
    features, labels = (
        np.log1p(pdf[["recency_days", "frequency", "monetary_usd"]].to_numpy()),
        pdf.segment.to_numpy() - 1,
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (np.diff(centroids[:, 2]) > 0).all()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )


def test_purchase_model_maximizes_likelihood(spark, sample):
    result_df = predictions.customer_alive_probability(spark, sample)
    assert_matches_sql(result_df.select(result_df.columns[:4]), HISTORIES_SQL, sample)
    pdf = result_df.toPandas()
    lgamma = np.vectorize(math.lgamma)
    x = pdf.repeat_days
    t = pdf.last_day
    age = pdf.age_days

    def log_odds(r, alpha, a, b):
        inactivity_term = (r + x) * np.log((alpha + age) / (alpha + t))
        return np.where(
            x > 0, np.log(a / (b + np.maximum(x, 1) - 1)) + inactivity_term, -np.inf
        )

    def log_likelihood(r, alpha, a, b):
        purchase_term = (
            lgamma(r + x)
            - lgamma(r)
            + r * np.log(alpha)
            - (r + x) * np.log(alpha + age)
        )
        survival_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
        return (
            purchase_term + survival_term + np.logaddexp(0, log_odds(r, alpha, a, b))
        ).sum()

    (fitted_params,) = pdf[["r", "alpha", "a", "b"]].drop_duplicates().to_numpy()
    perturbed_params = fitted_params * np.exp(
        np.random.default_rng(1).normal(0, 0.02, (60, 4))
    )
    assert log_likelihood(*fitted_params) >= max(
        log_likelihood(*params) for params in perturbed_params
    )
    assert pdf.p_alive.to_numpy() == pytest.approx(
        np.exp(-np.logaddexp(0, log_odds(*fitted_params))), abs=1e-9
    )


def test_log_gamma(spark):
    values = [1e-6, 0.3, 1.0, 2.5, 40.0, 1e5]
    assert evaluate(spark, log_gamma, values, "double") == pytest.approx(
        {x: math.lgamma(x) for x in values}, abs=1e-8
    )


def test_value_forecast_matches_monte_carlo_simulation(spark):
    purchase_model = PurchaseModel(r=0.9, alpha=30.0, a=0.8, b=6.0)
    spend_model = SpendModel(p=3.0, q=4.0, gamma=50.0)
    repeats = 9
    age = 300
    usd = 520.0
    horizon_days = 730
    num_samples = 40_000
    history_df = create_small_dataframe(
        spark,
        [(repeats, 280, age, usd)],
        "repeat_days int, last_day int, age_days int, usd double",
    )
    columns = (
        "p_alive",
        "purchases",
        spend_model.expected_value(),
        spend_model.value_quantile(0.9),
    )
    p_alive, count, value, p90_value = (
        purchase_model.forecast(history_df, horizon_days, 0.1).select(*columns).first()
    )

    rng = np.random.default_rng(2)
    purchase_rate = rng.gamma(
        purchase_model.r + repeats, 1 / (purchase_model.alpha + age), (num_samples, 1)
    )
    max_purchases = rng.geometric(
        rng.beta(purchase_model.a, purchase_model.b + repeats, (num_samples, 1))
    ) * (rng.random((num_samples, 1)) < p_alive)
    times = rng.exponential(1 / purchase_rate, (num_samples, 120)).cumsum(axis=1)
    purchase_mask = (times <= horizon_days) & (np.arange(120) < max_purchases)
    inverse_scale = rng.gamma(
        spend_model.q + spend_model.p * (repeats + 1),
        1 / (spend_model.gamma + usd),
        (num_samples, 1),
    )
    simulated_values = (
        purchase_mask
        * rng.gamma(spend_model.p, 1 / inverse_scale, times.shape)
        * 1.1 ** (-times / DAYS_PER_YEAR)
    ).sum(axis=1)
    assert (count, value) == pytest.approx(
        (purchase_mask.sum(axis=1).mean(), simulated_values.mean()), rel=0.02
    )
    assert p90_value == pytest.approx(np.quantile(simulated_values, 0.9), rel=0.05)


def test_clv_forecast_matches_revenue_on_six_month_holdout(spark, sample):
    clv_pdf = predictions.probabilistic_clv(
        spark, sample, date(2024, 6, 30), years=0.5, yearly_discount=0
    ).toPandas()
    holdout_sql = f"""
    SELECT customer_id, sum(usd_amount) AS usd FROM ({CONVERT_ORDERS_LAST_KNOWN_RATE_SQL})
    WHERE order_date BETWEEN '2024-07-01' AND '2024-12-31' GROUP BY ALL
    """
    buyers_pdf = clv_pdf.dropna(subset="p_alive")
    pdf = buyers_pdf.merge(run_sql(holdout_sql, sample).to_pandas(), how="left").fillna(
        {"usd": 0}
    )
    assert pdf.expected_value_usd.sum() == pytest.approx(pdf.usd.sum(), rel=0.25)
    assert pdf.usd.between(pdf.low_value_usd, pdf.high_value_usd).mean() >= 0.8
    # Intervals starting at 0 also cover all zero-spend customers, so only the rest can have nominal 80% coverage.
    regulars_pdf = pdf[pdf.low_value_usd > 0]
    assert (
        0.65
        <= regulars_pdf.usd.between(
            regulars_pdf.low_value_usd, regulars_pdf.high_value_usd
        ).mean()
        <= 0.9
    )
    assert 0.05 <= (pdf.usd > pdf.high_value_usd)[pdf.high_value_usd > 0].mean() <= 0.2

    customers_sql = (
        "SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL"
    )
    assert sorted(clv_pdf.customer_id) == sorted(
        run_sql(customers_sql, sample)["customer_id"].to_pylist()
    )
    assert set(clv_pdf[clv_pdf.p_alive.isna()].expected_value_usd) == {0}


def test_markov_lifetime_value_matches_value_iteration(spark, odd_source):
    spend_by_customer = defaultdict(Counter)
    last_month = date_to_month_index(date(2024, 12, 1))
    for purchase in run_sql(
        f"{PURCHASES_SQL} AND year(order_day) >= 2022", odd_source
    ).to_pylist():
        spend_by_customer[purchase["customer_id"]][
            date_to_month_index(purchase["order_day"])
        ] += purchase["usd_amount"]
    transitions, states = defaultdict(list), {}
    for customer_id, monthly_spend in spend_by_customer.items():
        state = 0
        for month in range(min(monthly_spend) + 1, last_month + 1):
            transitions[state].append((month in monthly_spend, monthly_spend[month]))
            state = 0 if month in monthly_spend else min(state + 1, 12)
        states[customer_id] = state
    p_purchase, reward = np.array(
        [np.mean(transitions[state] or [(0, 0)], axis=0) for state in range(13)]
    ).T
    value = np.zeros(13)
    for _ in range(4000):
        value = reward + 0.99 * (
            p_purchase * value[0] + (1 - p_purchase) * value[[*range(1, 13), 12]]
        )

    actual = {
        row[0]: row[1:]
        for row in predictions.markov_lifetime_value(spark, odd_source).collect()
    }
    assert actual == {
        key: (state, pytest.approx(value[state], rel=1e-9))
        for key, state in states.items()
    }


def test_customer_matching_auc_on_holdout_reviews(spark, sample):
    result_df = identity.match_duplicate_customers(spark, sample)
    reviews_sql = """
    SELECT * EXCLUDE (reviewed_on), reviewed_on >= DATE '2024-11-01' AS is_test FROM match_reviews
    WHERE left_customer_id IN (SELECT customer_id FROM raw_customers)
      AND right_customer_id IN (SELECT customer_id FROM raw_customers)
    """
    assert_matches_sql(result_df.drop("match_probability"), reviews_sql, sample)
    pdf = result_df.where("is_test AND same_person IS NOT NULL").toPandas()
    assert area_under_curve(pdf.match_probability, pdf.same_person) >= 0.85
