"""Estimate future customer value with a Markov chain whose state is the number of months since the last order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Customers who have been inactive for this many months or more share one state.
LAST_STATE = 12


def compute_order_gaps(customer_months: DataFrame, last_month: int) -> DataFrame:
    """Return the gap in ``months`` from each of a customer's active months to the next, and that next month's ``usd``.

    The gap after a customer's last active month is censored at ``last_month``, and its ``usd`` is null.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return customer_months.select(
        "customer_id",
        (
            F.lead("month", default=last_month).over(customer_window) - F.col("month")
        ).alias("months"),
        F.lead("usd").over(customer_window).alias("usd"),
    )


def compute_state_values(order_gaps: DataFrame, monthly_discount: float) -> list[float]:
    """Compute the discounted value of all future orders for a customer in each state.

    Spark aggregates the gaps by length, then the driver solves a linear system with one equation per state.
    """
    num_states = LAST_STATE + 1
    exposure, repurchases, revenue = np.zeros((3, num_states))
    gap_stats = (
        order_gaps.filter(F.col("months") > 0)
        .groupBy("months")
        .agg(F.count("*"), F.count("usd"), F.sum("usd"))
    )
    for months, gap_count, repurchase_count, usd in sorted(gap_stats.collect()):
        visited_states = np.minimum(np.arange(months), LAST_STATE)
        exposure += gap_count * np.bincount(visited_states, minlength=num_states)
        repurchases[visited_states[-1]] += repurchase_count
        revenue[visited_states[-1]] += float(usd or 0)

    states = np.arange(num_states)
    p_repurchase = repurchases / np.maximum(exposure, 1)
    reward = revenue / np.maximum(exposure, 1)
    transition_matrix = np.zeros((num_states, num_states))
    transition_matrix[:, 0] = p_repurchase
    transition_matrix[states, np.minimum(states + 1, LAST_STATE)] = 1 - p_repurchase
    return np.linalg.solve(
        np.eye(num_states) - monthly_discount * transition_matrix, reward
    ).tolist()
