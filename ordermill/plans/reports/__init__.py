"""Reports on customer value, buying behaviour and revenue."""

from ordermill.plans.reports.behaviour import (
    customer_value_timeline,
    monthly_customer_movements,
    repeat_purchase_survival,
    rfm_scores,
)
from ordermill.plans.reports.cohorts import (
    cohort_retention_curve,
    cohort_value_summary,
    top_customers_per_cohort,
)
from ordermill.plans.reports.estimates import (
    approx_active_customers,
    approx_heavy_customers,
)
from ordermill.plans.reports.lifetime_value import (
    approx_clv_percentiles,
    clv_by_order_status,
    clv_deciles,
    clv_report,
    clv_with_store_orders,
)
from ordermill.plans.reports.revenue import revenue_rollup, rolling_daily_revenue

__all__ = [
    "clv_report",
    "cohort_value_summary",
    "cohort_retention_curve",
    "top_customers_per_cohort",
    "clv_deciles",
    "clv_by_order_status",
    "clv_with_store_orders",
    "rfm_scores",
    "revenue_rollup",
    "rolling_daily_revenue",
    "customer_value_timeline",
    "monthly_customer_movements",
    "repeat_purchase_survival",
    "approx_active_customers",
    "approx_clv_percentiles",
    "approx_heavy_customers",
]
