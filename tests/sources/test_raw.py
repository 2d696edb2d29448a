"""Tests for reading source tables. All contact details are fictional."""

import pytest

from ordermill.sources import raw
from ordermill.sources.raw import (
    SchemaMismatchError,
    SourceReadError,
    read_table,
    retry_reads,
)
from tests.support import to_multiset


@pytest.fixture
def view(spark):
    """Yield a factory for temporary views that are dropped after the test."""
    view_names = []

    def create_view(name, columns):
        spark.sql(f"SELECT {columns}").createTempView(name)
        view_names.append(name)

    yield create_view
    for name in view_names:
        spark.catalog.dropTempView(name)


def test_csv_read_applies_schema_and_preserves_extra_columns(spark, tmp_path):
    csv_text = 'customer_id,full_name,email,phone,signup_date,tier\n5,"Finch, ""O""\nJr", a ,0012,2023-01-10,01\n'
    (tmp_path / "raw_customers.csv").write_text(csv_text)
    df = read_table(spark, str(tmp_path), "raw_customers")
    assert list(to_multiset(df)) == [
        (5, 'Finch, "O"\nJr', " a ", "0012", "2023-01-10", "01")
    ]


def test_maps_source_database_view_to_table_schema(spark, view):
    view(
        "vw_exchange_rates",
        "'EUR' AS currency, 1.25 AS rate_to_usd, DATE '2024-03-04' AS date",
    )
    rates_df = read_table(spark, "catalog:", "exchange_rates")
    assert rates_df.dtypes == [
        ("currency", "string"),
        ("rate_to_usd", "double"),
        ("rate_date", "string"),
    ]
    assert list(to_multiset(rates_df)) == [("EUR", 1.25, "2024-03-04")]


def test_rejects_floating_point_phone_column(spark, view):
    view(
        "raw_customers",
        "1 AS customer_id, NULL AS full_name, '' AS email, 5550102D AS phone, '' AS signup_date",
    )
    with pytest.raises(SchemaMismatchError, match="phone is double"):
        read_table(spark, "catalog:", "raw_customers")


def test_schema_error_names_missing_column(spark, view):
    view("exchange_rates", "'EUR' AS currency, 1.25 AS rate_to_usd")
    with pytest.raises(SchemaMismatchError, match="rate_date"):
        read_table(spark, "catalog:", "exchange_rates")


def test_retries_unreadable_table_but_not_missing_table(spark, tmp_path, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(raw, "sleep", retry_delays.append)
    with pytest.raises(FileNotFoundError):
        retry_reads(lambda: read_table(spark, str(tmp_path), "raw_orders"))
    assert retry_delays == []

    (tmp_path / "raw_orders.parquet").write_text("corrupted on purpose")
    with pytest.raises(SourceReadError):
        retry_reads(lambda: read_table(spark, str(tmp_path), "raw_orders"))
    assert retry_delays == [5, 5]


def test_rejects_column_with_reserved_prefix(spark, shop, tmp_path):
    df = read_table(spark, shop.source, "raw_orders").selectExpr(
        "*", "true AS _om_deleted"
    )
    df.write.parquet(f"{tmp_path}/raw_orders.parquet")
    with pytest.raises(SchemaMismatchError, match="reserved"):
        read_table(spark, str(tmp_path), "raw_orders")
