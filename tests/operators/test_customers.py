"""Tests for customer deduplication and cleaning. All contact details are synthetic."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from ordermill.operators.customers import (
    clean_customers,
    deduplicate_customers,
    build_golden_records,
    build_version_history,
)
from tests.shop import customer, add_sequence_numbers, generate_dirty_tables
from tests.support import to_multiset, create_raw_df


def customers(spark, *records):
    return create_raw_df(
        spark, "raw_customers", add_sequence_numbers("row_seq", records)
    )


def get_deduplicated_names(df, **options):
    return sorted(
        row.full_name for row in deduplicate_customers(df, **options).collect()
    )


def test_deduplication_keeps_latest_signup(spark):
    df = customers(
        spark,
        customer(1, "2023-08-01", full_name="new"),
        customer(1, "2023-02-01", full_name="old"),
        customer(2, "2022-01-01", full_name="only"),
    )
    assert get_deduplicated_names(df) == ["new", "only"]


def test_deduplication_keeps_last_source_row_on_tie(spark):
    assert get_deduplicated_names(
        customers(spark, customer(1, full_name="z"), customer(1, full_name="last"))
    ) == ["last"]


def test_deduplication_prefers_undated_row_unless_disabled(spark):
    df = customers(
        spark,
        customer(1, "2023-02-30", full_name="undated"),
        customer(1, full_name="dated"),
    )
    assert get_deduplicated_names(df) == ["undated"]
    assert get_deduplicated_names(df, undated_wins=False) == ["dated"]


def test_deduplication_treats_null_ids_as_one_customer(spark):
    assert get_deduplicated_names(
        customers(spark, customer(None, full_name="a"), customer(None, full_name="b"))
    ) == ["b"]


def test_deduplication_without_row_seq_is_order_independent(spark):
    records = [customer(1, full_name=name) for name in "bca"]
    results = [
        get_deduplicated_names(customers(spark, *ordering).drop("row_seq"))
        for ordering in (records, records[::-1])
    ]
    assert results[0] == results[1]


def test_cleaning_does_not_fill_missing_values_from_older_rows(spark):
    df = customers(
        spark,
        customer(1, "2023-02-01", email="old@shop.example", phone="1"),
        customer(1, "2023-08-01", phone="+99 (555) 010"),
    )
    assert list(to_multiset(clean_customers(df), "email", "phone")) == [
        ("unknown@domain.com", "99555010")
    ]


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_customers(
        create_raw_df(spark, "raw_customers", generate_dirty_tables()["raw_customers"])
    )
    assert to_multiset(clean_customers(cleaned_df)) == to_multiset(cleaned_df)


def test_cleaning_preserves_extra_columns_on_empty_input(spark):
    df = customers(spark).withColumn("loyalty.tier", F.lit("plus"))
    assert clean_customers(df).columns == df.columns
    assert clean_customers(df).isEmpty()


def test_golden_record_uses_latest_non_missing_value_per_field(spark):
    df = customers(
        spark,
        customer(1, "2022-05-01", email="first@shop.example", phone="1"),
        customer(1, "2023-05-01", full_name=" ", email="nan", phone="2"),
        customer(
            1, "someday", full_name="Undated", email="undated@shop.example", phone="3"
        ),
    )
    assert list(to_multiset(build_golden_records(df))) == [
        (1, "Orla Finch", "first@shop.example", "2", date(2022, 5, 1), 3)
    ]


def test_reverting_to_earlier_value_creates_new_version(spark):
    phones = {
        "2023-01-01": "1-1",
        "2023-02-01": "11",
        "2023-03-01": None,
        "2023-04-01": "11",
    }
    history_df = build_version_history(
        customers(
            spark, *(customer(1, day, phone=phone) for day, phone in phones.items())
        )
    )
    assert to_multiset(
        history_df, "version", "phone", "valid_from", "valid_to"
    ) == Counter(
        [
            (1, "11", date(2023, 1, 1), date(2023, 3, 1)),
            (2, None, date(2023, 3, 1), date(2023, 4, 1)),
            (3, "11", date(2023, 4, 1), None),
        ]
    )
