"""Distributed maximum-likelihood estimation for models with a few positive parameters."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import as_column
from ordermill.sources.literals import inline_numbers

MAX_ITERATIONS = 200
# The fit converges when the predicted log-likelihood gain is within the relative TOLERANCE, or within
# the absolute MIN_GAIN, where the two models are statistically indistinguishable.
TOLERANCE = 1e-8
MIN_GAIN = 1e-3

# Optimization runs in log-parameter space, with these limits on magnitude and step size.
_PARAMETER_BOUND = 14.0
_MAX_STEP_SIZE = 1.5
_FINITE_DIFF_STEP = 1e-3


def log_gamma(value: Column | str) -> Column:
    """Compute ln Gamma(x) for x > 0 to eight decimals, using Stirling's series at x + 6 and the gamma recurrence."""
    x = as_column(value)
    z = x + 6
    series = (
        (z - 0.5) * F.log(z)
        - z
        + (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    )
    return (
        series
        + math.log(2 * math.pi) / 2
        - F.log(math.prod((x + shift for shift in range(1, 6)), start=x))
    )


class _Derivatives(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> _Derivatives:
    """Return the value and finite-difference gradient and Hessian from one batched call to ``objective``."""
    num_params = len(point)
    deltas = np.eye(num_params) * _FINITE_DIFF_STEP
    pairs = list(itertools.combinations(range(num_params), 2))
    values = objective(
        point
        + np.vstack(
            [
                np.zeros(num_params),
                deltas,
                -deltas,
                *(deltas[i] + deltas[j] for i, j in pairs),
            ]
        )
    )
    (value,), forward, backward, cross_values = np.split(
        values, [1, 1 + num_params, 1 + 2 * num_params]
    )
    hessian = np.diag(forward + backward - 2 * value)
    for (i, j), cross_value in zip(pairs, cross_values, strict=True):
        hessian[i, j] = hessian[j, i] = cross_value - forward[i] - forward[j] + value
    return _Derivatives(
        value,
        (forward - backward) / (2 * _FINITE_DIFF_STEP),
        hessian / _FINITE_DIFF_STEP**2,
    )


def _newton_step(point: np.ndarray, derivatives: _Derivatives) -> np.ndarray:
    """Compute a bounded Newton step, using absolute eigenvalues to ascend even where the objective is not concave."""
    eigenvalues, eigenvectors = np.linalg.eigh(derivatives.hessian)
    slopes = eigenvectors.T @ derivatives.gradient
    step = eigenvectors @ (
        slopes
        / np.maximum(np.abs(eigenvalues), np.abs(slopes) / _MAX_STEP_SIZE + 1e-12)
    )
    return np.clip(point + step, -_PARAMETER_BOUND, _PARAMETER_BOUND) - point


def maximize(
    df: DataFrame, log_likelihood: Callable[..., Column], start: Sequence[float]
) -> list[float]:
    """Find the parameters that maximize the sum of ``log_likelihood(*parameters)`` over a materialized DataFrame.

    Each Newton step makes one pass over the data, evaluating every row at a few nearby parameter
    sets and collecting only the sums. Returns ``start`` if the input is empty.
    """
    if df.isEmpty():
        return list(start)
    param_names = [f"parameter_{i}" for i in range(len(start))]
    total_log_likelihood = F.sum(log_likelihood(*map(F.col, param_names)))

    def evaluate_objective(points: np.ndarray) -> np.ndarray:
        candidates = inline_numbers(
            point=range(len(points)),
            **dict(zip(param_names, np.exp(points).T, strict=True)),
        )
        sums = (
            df.select("*", candidates)
            .groupBy("point")
            .agg(total_log_likelihood)
            .collect()
        )
        return np.array([value for _, value in sorted(sums)])

    log_params = np.log(start)
    current = _estimate_derivatives(evaluate_objective, log_params)
    step = _newton_step(log_params, current)
    for _ in range(MAX_ITERATIONS):
        if current.gradient @ step <= max(TOLERANCE * abs(current.value), MIN_GAIN):
            return np.exp(log_params).tolist()
        trial = _estimate_derivatives(evaluate_objective, log_params + step)
        if trial.value > current.value:
            log_params, current = log_params + step, trial
            step = _newton_step(log_params, current)
        else:
            step /= 4
    raise ArithmeticError(f"The fit was still improving after {MAX_ITERATIONS} passes")
