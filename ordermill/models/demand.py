"""Forecast daily order counts from trend, day of week and yearly seasonality.

A single regression handles any length of history. Regularization shrinks each effect toward 0 unless
the data supports it, so a partially observed season gets partial weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import coalesce_zero
from ordermill.models.purchases import DAYS_PER_YEAR
from ordermill.sources.literals import inline_numbers

# Number of yearly harmonics, enough to capture a seasonal peak about a month wide.
FOURIER_ORDER = 10
# Each currency's level is estimated from the trading days in this lookback window, ending at the cutoff.
LEVEL_DAYS = 56
# Overdispersion: variation in a daily total beyond Poisson noise, as a fraction of the total.
DAILY_NOISE = 0.1
MAX_ITERATIONS = 500

# Trend changepoints, in years before the cutoff. The oldest give outlier dates their own trend segment.
_KNOTS = 2.0 ** np.arange(-0.5, 11, 0.5)


def _build_design_matrix(days: np.ndarray, cutoff: date) -> np.ndarray:
    """Build one row per date ordinal, scaling each column by its expected effect size on the log scale."""
    years_ago = (cutoff.toordinal() - days) / DAYS_PER_YEAR
    trend = [
        np.full(len(days), 20.0),
        0.5 * years_ago,
        *(0.2 * np.maximum(years_ago - knot, 0) for knot in _KNOTS),
    ]
    weekdays = [days % 7 == weekday for weekday in range(7)]
    seasonality = [
        0.15 / k * basis(2 * math.pi * k * years_ago)
        for k in range(1, FOURIER_ORDER + 1)
        for basis in (np.sin, np.cos)
    ]
    return np.column_stack([*trend, *weekdays, *seasonality])


def trading_days(totals: Mapping[date, int], cutoff: date) -> np.ndarray:
    """Return ordinals for each order date and the next six days, up to the cutoff. Longer gaps count as missing data."""
    days = np.unique(
        np.array([day.toordinal() for day in totals], int)[:, None] + np.arange(7)
    )
    return days[days <= cutoff.toordinal()]


def fit_calendar(
    totals: Mapping[date, int], cutoff: date
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a negative binomial ridge regression on all trading days and return a predictor of totals by date ordinal."""
    days = trading_days(totals, cutoff)
    counts = np.array([totals.get(date.fromordinal(day), 0) for day in days], float)
    design = _build_design_matrix(days, cutoff)
    log_expected = np.log(counts + 0.5)
    for _ in range(MAX_ITERATIONS):
        expected = np.exp(log_expected)
        dispersion = 1 + DAILY_NOISE**2 * expected
        curvature = (
            expected
            * (1 + DAILY_NOISE**2 * np.maximum(counts, expected))
            / dispersion**2
        )
        normal_matrix = design.T * curvature @ design + np.eye(design.shape[1])
        coefficients = np.linalg.solve(
            normal_matrix,
            design.T @ (curvature * log_expected + (counts - expected) / dispersion),
        )
        delta = design @ coefficients - log_expected
        if (max_delta := np.abs(delta).max(initial=0)) < 1e-5:
            return lambda ordinals: np.exp(
                _build_design_matrix(ordinals, cutoff) @ coefficients
            )
        log_expected += delta / max(max_delta, 1)
    raise ArithmeticError(f"The fit was still improving after {MAX_ITERATIONS} passes")


def forecast_orders(daily_orders: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Return ``forecast_orders`` per currency and day after the cutoff, from materialized daily ``orders`` up to it.

    Trend and seasonality are fitted on daily totals across all currencies, because a low-volume
    currency is too noisy on its own. The forecast is then scaled to each currency's recent volume.
    """
    order_day = F.col("order_day")
    history = daily_orders.filter(order_day <= cutoff)
    totals = dict(history.groupBy(order_day).agg(F.sum("orders")).collect())
    predict = fit_calendar(totals, cutoff)
    active_days = trading_days(totals, cutoff)

    lookback_start = cutoff - timedelta(days=LEVEL_DAYS - 1)
    expected_total = predict(
        active_days[active_days >= lookback_start.toordinal()]
    ).sum()
    steps = np.arange(1, (end_date - cutoff).days + 1)
    shares = (
        predict(cutoff.toordinal() + steps) / expected_total
        if expected_total
        else np.zeros(len(steps))
    )
    levels = history.groupBy("currency_code").agg(
        F.sum(F.when(order_day >= lookback_start, F.col("orders"))).alias("recent")
    )
    return levels.select("*", inline_numbers(step=steps, share=shares)).select(
        "currency_code",
        F.date_add(F.lit(cutoff), F.col("step").cast("int")).alias("order_day"),
        (F.col("share") * coalesce_zero("recent")).alias("forecast_orders"),
    )
