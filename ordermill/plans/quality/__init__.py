"""Data quality and reconciliation jobs for the raw data."""

from ordermill.plans.quality.accounting import (
    audit_sample_by_currency,
    quality_gated_load,
    reconcile_raw_to_facts,
)
from ordermill.plans.quality.checks import (
    data_quality_report,
    dq_bad_phones,
    dq_duplicate_customer_ids,
    dq_duplicate_customer_rows,
    dq_missing_currency,
    dq_missing_emails,
    dq_missing_order_dates,
    dq_nonpositive_amounts,
    dq_orphan_orders,
    dq_rate_coverage,
    dq_status_counts,
    dq_unrated_orders,
)
from ordermill.plans.quality.drift import detect_order_drift
from ordermill.plans.quality.profiles import phone_format_profile, source_column_profile
from ordermill.plans.quality.suspects import (
    duplicate_order_ids,
    order_amount_outliers,
    orders_before_signup,
)

__all__ = [
    "data_quality_report",
    "dq_duplicate_customer_ids",
    "dq_duplicate_customer_rows",
    "dq_missing_emails",
    "dq_bad_phones",
    "dq_nonpositive_amounts",
    "dq_missing_currency",
    "dq_missing_order_dates",
    "dq_orphan_orders",
    "dq_unrated_orders",
    "dq_status_counts",
    "dq_rate_coverage",
    "duplicate_order_ids",
    "source_column_profile",
    "phone_format_profile",
    "orders_before_signup",
    "order_amount_outliers",
    "detect_order_drift",
    "quality_gated_load",
    "reconcile_raw_to_facts",
    "audit_sample_by_currency",
]
