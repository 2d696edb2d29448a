"""Structured Streaming jobs that incrementally update warehouse tables from the feeds."""

from ordermill.streaming.customers import stream_customer_dimension
from ordermill.streaming.exports import load_landed_order_files
from ordermill.streaming.monitors import (
    stream_completed_revenue,
    stream_hourly_quality,
    stream_status_transitions,
)
from ordermill.streaming.orders import stream_clean_orders, stream_customer_spend
from ordermill.streaming.waiting import stream_orders_await_rates, stream_orphan_alerts

__all__ = [
    "stream_clean_orders",
    "stream_customer_dimension",
    "stream_customer_spend",
    "stream_hourly_quality",
    "stream_completed_revenue",
    "stream_orders_await_rates",
    "stream_orphan_alerts",
    "stream_status_transitions",
    "load_landed_order_files",
]
