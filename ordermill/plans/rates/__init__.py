"""Jobs that repair exchange rate data and measure the impact of its quality issues."""

from ordermill.plans.rates.faults import rate_conflicts, rate_gaps, rate_spikes
from ordermill.plans.rates.repair import (
    clv_rate_gap_impact,
    constant_currency_revenue,
    convert_orders_last_known_rate,
    daily_rate_calendar,
    recover_order_dates,
)

__all__ = [
    "daily_rate_calendar",
    "convert_orders_last_known_rate",
    "recover_order_dates",
    "rate_gaps",
    "rate_conflicts",
    "rate_spikes",
    "clv_rate_gap_impact",
    "constant_currency_revenue",
]
