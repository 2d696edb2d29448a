"""Incremental maintenance jobs that update warehouse tables without a full rebuild."""

from ordermill.plans.upkeep.customers import (
    customer_dimension_diff,
    merge_customer_feed,
    resolve_orphan_orders,
)
from ordermill.plans.upkeep.journal import post_revenue_journal
from ordermill.plans.upkeep.lifetime_value import refresh_clv_incrementally
from ordermill.plans.upkeep.orders import backfill_order_months, merge_order_feed
from ordermill.plans.upkeep.publishing import publish_tables_for_sql
from ordermill.plans.upkeep.restatement import restate_orders_for_new_rates
from ordermill.plans.upkeep.retention import erase_dormant_customers

__all__ = [
    "merge_customer_feed",
    "merge_order_feed",
    "restate_orders_for_new_rates",
    "backfill_order_months",
    "refresh_clv_incrementally",
    "customer_dimension_diff",
    "resolve_orphan_orders",
    "post_revenue_journal",
    "erase_dormant_customers",
    "publish_tables_for_sql",
]
