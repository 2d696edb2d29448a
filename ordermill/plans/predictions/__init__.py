"""Jobs that fit a model and apply it."""

from ordermill.plans.predictions.customers import (
    customer_alive_probability,
    customer_value_segments,
    markov_lifetime_value,
    predict_customer_churn,
    predict_customer_spend,
    probabilistic_clv,
)
from ordermill.plans.predictions.orders import (
    forecast_daily_orders,
    infer_missing_currency,
    learned_order_anomalies,
)

__all__ = [
    "markov_lifetime_value",
    "predict_customer_spend",
    "predict_customer_churn",
    "customer_value_segments",
    "customer_alive_probability",
    "probabilistic_clv",
    "infer_missing_currency",
    "forecast_daily_orders",
    "learned_order_anomalies",
]
