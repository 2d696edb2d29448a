"""Declared schemas of the raw tables. Extra source columns pass through unchanged."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_CUSTOMER_FIELDS = dict(
    customer_id=_ID, full_name=_TEXT, email=_TEXT, phone=_TEXT, signup_date=_TEXT
)
_ORDER_FIELDS = dict(
    order_id=_ID,
    customer_id=_ID,
    order_date=_TEXT,
    total_amount=_NUMBER,
    currency=_TEXT,
    status=_TEXT,
    note=_TEXT,
)
_RATE_FIELDS = dict(currency=_TEXT, rate_to_usd=_NUMBER, rate_date=_TEXT)
_MESSAGE_FIELDS = dict(message_id=_ID, received_at=_INSTANT)
_LINE_FIELDS = dict(line_id=_ID, file_name=_TEXT, line=_TEXT)

SCHEMAS = {
    "raw_customers": _build_schema(row_seq=_ID, **_CUSTOMER_FIELDS),
    "raw_orders": _build_schema(**_ORDER_FIELDS),
    "exchange_rates": _build_schema(**_RATE_FIELDS),
    "customer_feed": _build_schema(**_MESSAGE_FIELDS, **_CUSTOMER_FIELDS),
    "order_feed": _build_schema(
        **_MESSAGE_FIELDS, changed_at=_INSTANT, **_ORDER_FIELDS
    ),
    "rate_feed": _build_schema(**_MESSAGE_FIELDS, **_RATE_FIELDS),
    "order_export_lines": _build_schema(**_LINE_FIELDS),
    "customer_export_lines": _build_schema(**_LINE_FIELDS),
    "match_reviews": _build_schema(
        review_id=_ID,
        left_customer_id=_ID,
        right_customer_id=_ID,
        reviewed_on=DateType(),
        same_person=BooleanType(),
    ),
}

# The tables of the full extract.
EXTRACT_TABLES = ("raw_customers", "raw_orders", "exchange_rates")

# Record schemas of the stores' export files.
ORDER_EXPORT_SCHEMA = _build_schema(
    **{name: dtype for name, dtype in _ORDER_FIELDS.items() if name != "note"}
)
CUSTOMER_EXPORT_SCHEMA = _build_schema(**_CUSTOMER_FIELDS)

# Declared columns that a source may omit.
OPTIONAL_COLUMNS = frozenset({"row_seq", "note"})

# Naming in the shop's source database: the declared-to-source column mapping and the view name prefix.
SOURCE_COLUMN_NAMES = {"rate_date": "date"}
VIEW_PREFIX = "vw_"
