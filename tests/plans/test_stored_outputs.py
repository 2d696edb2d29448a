"""Tests for the side outputs that jobs persist and the sort order of their results."""

import pytest

from ordermill.plans import load, quality, reports, upkeep
from ordermill.plans.access import publish_to_catalog, register_views
from ordermill.sources.raw import read_table
from ordermill.warehouse import Warehouse
from tests.shop import ORDER_EXPORT_HEADER, generate_dirty_tables
from tests.support import assert_matches_sql, to_multiset, get_reference_sql


def test_valid_and_quarantined_orders_reconcile_with_source_after_rerun(
    spark, odd_source, target
):
    load.quarantine_invalid_orders(spark, odd_source, target)
    quarantined_df = load.quarantine_invalid_orders(spark, odd_source, target).drop(
        "reason"
    )
    combined_df = Warehouse(spark, target).read("valid_orders").union(quarantined_df)
    assert to_multiset(combined_df) == to_multiset(
        read_table(spark, odd_source, "raw_orders")
    )


def test_quality_report_persists_results_of_every_check(spark, odd_source, target):
    quality.data_quality_report(spark, odd_source, target)
    view_names = register_views(spark, target)
    assert view_names == sorted(job for job in quality.__all__ if job.startswith("dq_"))
    for name in view_names:
        assert_matches_sql(spark.table(name), get_reference_sql(name), odd_source)


def test_quality_gate_publishes_passing_days_and_quarantines_the_rest(
    spark, odd_source, target
):
    daily_results = quality.quality_gated_load(spark, odd_source, target).collect()
    warehouse = Warehouse(spark, target)
    published_counts = {
        (str(day.order_day),): day.published_rows for day in daily_results if day.passed
    }
    assert published_counts
    assert to_multiset(warehouse.read("passed_facts"), "order_date") == published_counts
    assert warehouse.read("held_orders").count() == sum(
        day.num_orders for day in daily_results if not day.passed
    )


@pytest.mark.parametrize("kind", ["order", "customer"])
def test_incremental_export_ingestion_adds_only_new_lines(spark, shop, target, kind):
    job = getattr(load, f"ingest_{kind}_exports")
    table = f"{kind}_export_lines"
    lines = generate_dirty_tables()[table]
    for batch in (lines[:120:2], [], lines[120:], lines[1:120:2]):
        loaded_df = job(spark, shop.add(**{table: batch}).source, target)
    assert_matches_sql(loaded_df, get_reference_sql(job.__name__), shop.source)


def test_rejected_lines_are_stored_with_raw_text(spark, shop, target):
    lines = [ORDER_EXPORT_HEADER, "1,2,2024-07-01,3.5,EUR,done", "1,2"]
    shop.add(
        order_export_lines=[
            {"line_id": i, "file_name": "july.csv", "line": line}
            for i, line in enumerate(lines)
        ]
    )
    load.ingest_order_exports(spark, shop.source, target)
    warehouse = Warehouse(spark, target)
    assert list(to_multiset(warehouse.read("exported_orders"))) == [
        (1, "july.csv", 1, 2, "2024-07-01", 3.5, "EUR", "done")
    ]
    assert list(to_multiset(warehouse.read("exported_orders_rejected"))) == [
        (2, "july.csv", "1,2", "bad_shape")
    ]


def test_reports_run_on_warehouse_without_raw_tables(spark, odd_source, target):
    load.etl_full_refresh(spark, odd_source, target)
    for job in (reports.clv_report, reports.clv_by_order_status):
        assert_matches_sql(
            job(spark, target), get_reference_sql(job.__name__), odd_source
        )


def test_catalog_views_are_pinned_to_last_published_version(spark, odd_source, target):
    load.etl_full_refresh(spark, odd_source, target)
    publish_to_catalog(spark, target, "analytics")
    assert Warehouse(spark, target).latest_version() == 1
    upkeep.merge_order_feed(spark, odd_source, target)
    assert_matches_sql(
        spark.table("analytics.dim_customers"),
        get_reference_sql("clean_customers"),
        odd_source,
    )
    assert_matches_sql(
        spark.table("analytics.fct_orders"),
        get_reference_sql("clean_orders"),
        odd_source,
    )

    publish_to_catalog(spark, target, "analytics")
    assert_matches_sql(
        spark.table("analytics.fct_orders").drop("changed_at"),
        get_reference_sql("merge_order_feed"),
        odd_source,
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (reports.clv_report, lambda row: -row.lifetime_value_usd),
        (quality.dq_status_counts, lambda row: -row.num_orders),
        (
            quality.dq_duplicate_customer_rows,
            lambda row: (row.customer_id, row.signup_date is not None, row.signup_date),
        ),
    ],
)
def test_results_are_sorted(spark, odd_source, job, key):
    sort_keys = [key(row) for row in job(spark, odd_source).collect()]
    assert sort_keys == sorted(sort_keys)


def test_repeated_refreshes_delete_old_versions_except_previous_and_pinned(
    spark, shop, target
):
    source = shop.add(raw_orders=[{"order_id": 1, "total_amount": 5.0}]).source
    load.etl_full_refresh(spark, source, target)
    publish_to_catalog(spark, target, "pinned")
    *_, previous_df, _ = (
        load.etl_full_refresh(spark, source, target) for _ in range(4)
    )
    assert len(Warehouse(spark, target).unused_folders(tables=["fct_orders"])) == 2
    assert previous_df.count() == spark.table("pinned.fct_orders").count() == 1
