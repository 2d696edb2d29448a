"""Jobs that clean and load raw data."""

from ordermill.plans.load.customers import (
    clean_customers,
    customer_golden_record,
    customer_version_history,
    deduplicate_customers,
    deduplicate_customers_dated_first,
    standardize_contacts,
)
from ordermill.plans.load.exports import ingest_customer_exports, ingest_order_exports
from ordermill.plans.load.extract import (
    extract_customers,
    extract_exchange_rates,
    extract_orders,
)
from ordermill.plans.load.orders import (
    clean_orders,
    convert_orders_to_usd,
    filter_invalid_orders,
    quarantine_invalid_orders,
)
from ordermill.plans.load.refresh import (
    etl_csv_fallback,
    etl_full_refresh,
    etl_run_counts,
)
from ordermill.plans.load.star import build_order_star

__all__ = [
    "etl_full_refresh",
    "etl_csv_fallback",
    "etl_run_counts",
    "clean_customers",
    "clean_orders",
    "ingest_order_exports",
    "ingest_customer_exports",
    "standardize_contacts",
    "deduplicate_customers_dated_first",
    "convert_orders_to_usd",
    "quarantine_invalid_orders",
    "customer_golden_record",
    "customer_version_history",
    "build_order_star",
    "extract_customers",
    "extract_orders",
    "extract_exchange_rates",
    "deduplicate_customers",
    "filter_invalid_orders",
]
