from pathlib import Path

import duckdb
import pytest

from ordermill.plans.load.refresh import UNREACHABLE_TARGET, run_refresh
from ordermill.plans.upkeep import publish_tables_for_sql
from ordermill.sources import files
from ordermill.warehouse import Warehouse
from tests.shop import customer, make_feed_message, add_sequence_numbers, order, rate
from tests.support import Stopped, to_multiset


@pytest.fixture
def source(shop):
    return shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1)]),
        raw_orders=[order(1, 10.0, "EUR")],
        exchange_rates=[rate("EUR", 1.5)] * 2,
        rate_feed=[make_feed_message(1, 0, rate("EUR", 1.25))],
    ).source


def amounts(folder):
    """Read the USD amounts from fct_orders with DuckDB, as an external consumer would."""
    return [
        amount
        for (amount,) in duckdb.sql(
            f"SELECT usd_amount FROM '{folder}/fct_orders/*.parquet'"
        ).fetchall()
    ]


def test_published_paths_contain_only_latest_refresh(spark, source, target):
    report_df = publish_tables_for_sql(spark, source, target)
    assert set(to_multiset(report_df)) == {
        (1, 1, "Orla Finch", 2, 30.0, "2023-01"),
        (2, 1, "Orla Finch", 1, 12.5, "2023-01"),
    }
    assert amounts(target) == [12.5]
    assert sorted(path.name for path in Path(target).iterdir()) == [
        "dim_customers",
        "fct_orders",
    ]


def test_alternating_runs_archive_each_others_tables(
    spark, source, target, monkeypatch
):
    run_refresh(spark, source, target, plain=True)
    with monkeypatch.context() as other_run_patch:
        other_run_patch.setattr(files, "_own_folders", {})
        run_refresh(spark, source, target, plain=True, corrected_rates=True)
    run_refresh(spark, source, target, plain=True)
    assert amounts(target) == [15.0, 15.0]
    assert sorted(map(amounts, Path(target).glob("_replaced/*"))) == [
        [12.5],
        [15.0, 15.0],
    ]


def test_failed_refresh_leaves_published_tables_unchanged(spark, source, target):
    def crash_after_last_write(table):
        if table == "fct_orders":
            raise Stopped

    run_refresh(spark, source, target, plain=True)
    with pytest.raises(Stopped):
        run_refresh(
            spark,
            source,
            target,
            after_write=crash_after_last_write,
            plain=True,
            corrected_rates=True,
        )
    assert amounts(target) == [15.0, 15.0]


def test_plain_tables_do_not_overwrite_existing_warehouse(
    spark, source, target, tmp_path
):
    run_refresh(spark, source, target)
    assert run_refresh(
        spark, source, target, str(tmp_path / "csv"), plain=True
    ).used_fallback
    assert Warehouse(spark, target).read("fct_orders").count() == 2


def test_publish_to_unwritable_target_raises_after_csv_fallback(
    spark, source, tmp_path
):
    with pytest.raises(ValueError, match="saved as CSV"):
        publish_tables_for_sql(spark, source, UNREACHABLE_TARGET, str(tmp_path / "csv"))
    assert (tmp_path / "csv" / "clean_orders").is_dir()
