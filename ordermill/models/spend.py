"""The gamma-gamma model of customer spend per purchase (Fader and Hardie, 2013).

Amounts vary around each customer's mean with shape ``p``, and those means vary across customers
(``q``, ``gamma``). Estimates for customers with few purchases therefore shrink toward the population mean.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.likelihood import log_gamma, maximize

# The shape must exceed 2 for a customer's mean spend to have finite variance.
_MIN_SHAPE = 2.5


def _log_likelihood(p: Column, q: Column, gamma: Column) -> Column:
    shape = p * (F.col("repeat_days") + 1)
    usd = F.col("usd")
    log_normalizer = log_gamma(shape + q) - log_gamma(shape) - log_gamma(q)
    return log_normalizer - shape * F.log1p(gamma / usd) - q * F.log1p(usd / gamma)


def _normal_quantile(probability: Column) -> Column:
    """Return Tukey's approximation of the standard normal quantile, within 0.02 from the 1st to the 99th percentile."""
    return 4.91 * (F.pow(probability, 0.14) - F.pow(1 - probability, 0.14))


class SpendModel(NamedTuple):
    """Population-level gamma-gamma parameters. The column expressions apply to rows of a purchase forecast."""

    p: float
    q: float
    gamma: float

    @classmethod
    def fit(cls, histories: DataFrame) -> SpendModel:
        """Fit the model on materialized purchase histories with positive spend."""
        return cls(
            *maximize(
                histories.filter(F.col("usd") > 0),
                _log_likelihood,
                start=(2.0, 3.0, 60.0),
            )
        )

    def _shape(self) -> Column:
        return F.greatest(
            self.q + self.p * (F.col("repeat_days") + 1), F.lit(_MIN_SHAPE)
        )

    def usd_per_purchase(self) -> Column:
        """Return the expected amount of the customer's next purchase."""
        return self.p * (self.gamma + F.col("usd")) / (self._shape() - 1)

    def expected_value(self) -> Column:
        """Return the expected discounted value of the customer's future purchases."""
        return self.usd_per_purchase() * F.col("discounted")

    def value_quantile(self, probability: float) -> Column:
        """Return the quantile of the customer's discounted future value at ``probability``.

        The value is 0 if there is no purchase. Otherwise it is approximated by a gamma distribution matching
        its exact mean and variance, with the quantile computed by the Wilson-Hilferty formula.
        """
        p_buys = F.col("p_buys")
        moment_ratio = (self._shape() - 1) / (self._shape() - 2)
        second_moment = moment_ratio * (
            F.col("pairs") + F.col("squares") * (1 + 1 / self.p)
        )
        cube_root_variance = (
            F.greatest(second_moment * p_buys / F.pow("discounted", 2) - 1, F.lit(0.0))
            / 9
        )
        cube_root = (
            1
            - cube_root_variance
            + _normal_quantile(1 - (1 - probability) / p_buys)
            * F.sqrt(cube_root_variance)
        )
        quantile = (
            self.expected_value() / p_buys * F.pow(F.greatest(cube_root, F.lit(0.0)), 3)
        )
        return F.when(
            (p_buys > 1 - probability) & (F.col("discounted") > 1e-9), quantile
        ).otherwise(0.0)
