"""The BG/NBD model of purchase frequency and customer dropout (Fader, Hardie and Lee, 2005).

Each customer has a constant purchase rate drawn from a gamma distribution (``r``, ``alpha``),
and drops out after each repeat purchase with a probability drawn from a beta distribution
(``a``, ``b``). Time is measured in days, and orders on the same day count as one purchase.
"""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.likelihood import log_gamma, maximize
from ordermill.operators.joins import join_lookup, repartition_for_compute
from ordermill.sources.literals import inline_numbers
from ordermill.sources.scratch import materialize

DAYS_PER_YEAR = 365.25
HISTORY_COLUMNS = ("repeat_days", "last_day", "age_days")

_DROPOUT_NODES = 12
_TIME_NODES = 16


def build_purchase_histories(customer_days: DataFrame, as_of: date) -> DataFrame:
    """Aggregate per customer: ``repeat_days``, ``usd``, and days from the first purchase to the last and to ``as_of``."""
    first_order_day = F.min("order_day")
    return customer_days.groupBy("customer_id").agg(
        (F.count("*") - 1).cast("int").alias("repeat_days"),
        F.datediff(F.max("order_day"), first_order_day).alias("last_day"),
        F.datediff(F.lit(as_of), first_order_day).alias("age_days"),
        F.sum("usd").cast("double").alias("usd"),
    )


def _dropout_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return the log-odds of dropout; null without a repeat purchase, since dropout can only follow one."""
    x, t_x, age = map(F.col, HISTORY_COLUMNS)
    return F.when(
        x > 0, F.log(a / (b + (x - 1))) + (r + x) * F.log((alpha + age) / (alpha + t_x))
    )


def _log_likelihood(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    x, age = F.col("repeat_days"), F.col("age_days")
    purchase_term = (
        log_gamma(r + x)
        - log_gamma(r)
        + r * F.log(alpha)
        - (r + x) * F.log(alpha + age)
    )
    survival_term = (
        log_gamma(b + x) - log_gamma(b) + log_gamma(a + b) - log_gamma(a + b + x)
    )
    log_odds = _dropout_log_odds(r, alpha, a, b)
    # Numerically stable softplus, ln(1 + e^log_odds), to avoid overflow for very frequent buyers.
    dropout_term = F.coalesce(
        F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))), F.lit(0.0)
    )
    return F.col("count") * (purchase_term + survival_term + dropout_term)


def _gamma_nodes(shape: float) -> Column:
    """Generate quadrature rows (u, u_weight) for a gamma distribution with the Golub-Welsch algorithm."""
    i = np.arange(_DROPOUT_NODES)
    nodes, eigenvectors = np.linalg.eigh(
        np.diag(2 * i + shape) + np.diag(np.sqrt(i[1:] * (i[:-1] + shape)), -1)
    )
    return inline_numbers(u=nodes, u_weight=eigenvectors[0] ** 2)


def _time_nodes(horizon_days: float, yearly_discount: float) -> Column:
    """Generate Gauss-Legendre quadrature rows over the horizon, with the discount factor (``worth``) and its integral."""
    nodes, weights = np.polynomial.legendre.leggauss(_TIME_NODES)
    day = (nodes + 1) * horizon_days / 2
    decay = math.log1p(yearly_discount) / DAYS_PER_YEAR
    cumulative_discount = -np.expm1(-decay * day) / decay if decay else day
    return inline_numbers(
        day=day,
        day_weight=weights * horizon_days / 2,
        worth=np.exp(-decay * day),
        worth_so_far=cumulative_discount,
    )


class PurchaseModel(NamedTuple):
    """Population-level parameters of the BG/NBD model."""

    r: float
    alpha: float
    a: float
    b: float

    @classmethod
    def fit(cls, histories: DataFrame) -> PurchaseModel:
        """Fit on :func:`build_purchase_histories` output, grouping identical histories so the date range bounds the size."""
        history_counts = materialize(
            repartition_for_compute(histories.groupBy(*HISTORY_COLUMNS).count())
        )
        return cls(
            *maximize(history_counts, _log_likelihood, start=(1.0, 30.0, 1.0, 5.0))
        )

    def p_alive(self) -> Column:
        """Return the probability that a customer is still active, given their purchase history."""
        return F.coalesce(
            1 / (1 + F.exp(_dropout_log_odds(*map(F.lit, self)))), F.lit(1.0)
        )

    def forecast(
        self, histories: DataFrame, horizon_days: float, yearly_discount: float
    ) -> DataFrame:
        """Add each customer's purchase forecast for the next ``horizon_days``.

        The new columns are ``p_alive``, ``p_buys``, expected ``purchases``, and three sums over purchase discount
        factors: ``discounted`` (the factors), ``squares`` (their squares) and ``pairs`` (their products
        across distinct purchases). The last two are used to compute the variance of customer value.
        """
        join_keys = ["repeat_days", "age_days"]
        shape = self.r + F.col("repeat_days")
        rate = self.alpha + F.col("age_days")
        b = self.b + F.col("repeat_days")

        def to_dropout_prob(u: Column) -> Column:
            return -F.expm1(-u / b)

        # This change of variables maps the beta-distributed dropout probability to an approximately gamma-distributed u.
        u, u_mean = F.col("u"), F.lit(self.a)
        log_correction = (self.a - 1) * F.log(
            to_dropout_prob(u) / u * u_mean / to_dropout_prob(u_mean)
        )
        weight = F.col("u_weight") * F.exp(F.least(log_correction, F.lit(100.0)))
        p_dropout = to_dropout_prob(u)
        grid = repartition_for_compute(histories.select(join_keys).distinct()).select(
            "*", _gamma_nodes(self.a)
        )
        grid = grid.withColumns({"weight": weight, "p": p_dropout}).select(
            "*", _time_nodes(horizon_days, yearly_discount)
        )

        # Intensities of purchases on a given day and of purchase pairs ending on it, marginalized over the purchase rate.
        attrition = 1 + F.col("p") * F.col("day") / rate
        intensity = (
            F.col("weight")
            * F.col("day_weight")
            * shape
            / rate
            * F.pow(attrition, -shape - 1)
        )
        pair_intensity = intensity * (1 - F.col("p")) * (shape + 1) / rate / attrition
        discount_factor = F.col("worth")
        terms = {
            "purchases": intensity,
            "discounted": intensity * discount_factor,
            "squares": intensity * discount_factor * discount_factor,
            "pairs": 2 * pair_intensity * discount_factor * F.col("worth_so_far"),
        }
        total_weight = F.sum("weight") / _TIME_NODES
        forecast_if_alive = grid.groupBy(join_keys).agg(
            *((F.sum(term) / total_weight).alias(name) for name, term in terms.items())
        )

        alive_prob = F.col("p_alive")
        return (
            join_lookup(histories, materialize(forecast_if_alive), join_keys)
            .withColumn("p_alive", self.p_alive())
            .withColumn(
                "p_buys", alive_prob * (1 - F.pow(1 + horizon_days / rate, -shape))
            )
            .withColumns({name: alive_prob * F.col(name) for name in terms})
        )
