import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException

from ordermill import streaming
from ordermill.sources.literals import create_small_dataframe
from ordermill.streaming.exports import LANDED_ORDERS, LANDED_REJECTS
from ordermill.streaming.orders import ORDER_LOG
from ordermill.streaming.runner import StreamOptions
from ordermill.warehouse import Load, Warehouse
from tests.shop import (
    ORDER_EXPORT_HEADER,
    feed_timestamp,
    customer,
    make_feed_message,
    generate_dirty_tables,
    order,
    rate,
)
from tests.support import assert_matches_sql, to_multiset, get_reference_sql

FEEDS = ("customer_feed", "order_feed", "rate_feed")
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions, since each one opens and commits its own state store in every micro-batch."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def inject_commit_failure(patch, batch_id, published):
    """Fail the given micro-batch's commit, just after it takes effect if ``published``, otherwise just before."""
    original_record = Load.record
    original_commit = Load.commit

    def failing_commit(txn):
        if published:
            original_commit(txn)
        raise OSError("crashed on purpose")

    def record_and_inject_failure(txn, progress_key, progress_value):
        original_record(txn, progress_key, progress_value)
        if progress_key.startswith("stream:") and progress_value == batch_id:
            patch.setattr(Load, "commit", failing_commit)

    patch.setattr(Load, "record", record_and_inject_failure)


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if get_reference_sql(name)]
)
def test_tolerates_out_of_order_data_duplicates_and_crashes(
    spark, shop, target, monkeypatch, name
):
    job = getattr(streaming, name)
    tables = generate_dirty_tables(seed=3)
    monkeypatch.setattr("ordermill.warehouse.MAX_FOLDERS", 2)
    shop.add(**tables | {feed: tables[feed][::2] for feed in FEEDS})
    shop.add(**{feed: tables[feed][1::2] for feed in FEEDS})
    for batch_id, published in [(1, True), (2, False)]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            inject_commit_failure(patch, batch_id, published)
            job(spark, shop.source, target, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, shop.source, target, ONE_FILE_PER_BATCH),
        get_reference_sql(name),
        shop.source,
    )


def test_resume_fails_when_checkpoint_is_missing(spark, shop, target):
    txn = Warehouse(spark, target).begin()
    txn.record(f"stream:{ORDER_LOG}", 3)
    txn.commit()
    with pytest.raises(FileNotFoundError, match="is gone"):
        streaming.stream_clean_orders(spark, shop.source, target)


@pytest.mark.parametrize(
    "name", ["stream_customer_dimension", "stream_status_transitions"]
)
def test_stream_matches_sql_without_broadcast_joins(
    spark, shop, monkeypatch, no_broadcast, name
):
    tables = generate_dirty_tables(seed=3)
    monkeypatch.setattr("ordermill.warehouse.MAX_FOLDERS", 1)
    shop.add(**tables | {feed: tables[feed][::2] for feed in FEEDS})
    shop.add(**{feed: tables[feed][1::2] for feed in FEEDS})
    assert_matches_sql(
        getattr(streaming, name)(spark, shop.source, None, ONE_FILE_PER_BATCH),
        get_reference_sql(name),
        shop.source,
    )


def test_orphan_alerts_are_deferred_until_feed_is_marked_complete(spark, shop, target):
    def run_orphan_alerts(complete_until, **feeds):
        source = shop.add(**feeds).source
        alerts = streaming.stream_orphan_alerts(
            spark, source, target, input_ends=False, complete_until=complete_until
        )
        return sorted(row.customer_id for row in alerts.collect())

    orders = [
        make_feed_message(i, hour, order(1, 1.0, customer_id=i))
        for i, hour in [(1, 0), (2, 0), (3, 0.01)]
    ]
    assert (
        run_orphan_alerts(
            None,
            order_feed=orders,
            customer_feed=[make_feed_message(3, 26, customer(2))],
        )
        == []
    )
    assert run_orphan_alerts(
        feed_timestamp(24), customer_feed=[make_feed_message(2, 23, customer(1))]
    ) == [2]


def test_conversion_uses_rate_delivered_out_of_order(spark, shop, target):
    shop.add(
        order_feed=[make_feed_message(1, 0, order(1, 1000.0, "JPY"))],
        rate_feed=[make_feed_message(2, 26, rate("EUR", 1.1))],
    )
    assert streaming.stream_orders_await_rates(
        spark, shop.source, target, input_ends=False
    ).isEmpty()
    shop.add(rate_feed=[make_feed_message(1, 23, rate("JPY", 0.007))])
    assert (
        streaming.stream_orders_await_rates(spark, shop.source, target)
        .first()
        .usd_amount
        == 7
    )


def test_extract_is_read_once_across_micro_batches(spark, shop, target, monkeypatch):
    shop.add(
        raw_customers=[customer(1)], order_feed=[make_feed_message(1, 0, order(1, 1.0))]
    )
    extract_file = max((shop.folder / "raw_customers.parquet").iterdir())
    original_record = Load.record

    def corrupt_extract_and_record(txn, progress_key, progress_value):
        extract_file.write_text("corrupted on purpose")
        original_record(txn, progress_key, progress_value)

    monkeypatch.setattr(Load, "record", corrupt_extract_and_record)
    assert streaming.stream_orphan_alerts(
        spark, shop.source, target, ONE_FILE_PER_BATCH
    ).isEmpty()


def test_conversion_uses_first_valid_rate_within_24_hours(spark, shop, target):
    quotes = [
        (3, rate("EUR", 0.0)),
        (24, rate("eur ", 2.0)),
        (25, rate("EUR", 3.0)),
        (24.01, rate("JPY", 0.01)),
    ]
    shop.add(
        order_feed=[
            make_feed_message(1, 0, order(1, 10.0, "EUR")),
            make_feed_message(2, 0, order(2, 10.0, "JPY")),
        ],
        rate_feed=[
            make_feed_message(message_id, hours, quote)
            for message_id, (hours, quote) in enumerate(quotes)
        ],
    )
    result_df = streaming.stream_orders_await_rates(spark, shop.source, target)
    assert set(
        to_multiset(result_df, "message_id", "rate_message_id", "usd_amount")
    ) == {(1, 1, 20.0), (2, None, 10.0)}


def test_keeps_very_late_messages_and_drops_late_duplicates(spark, shop, target):
    old_message = make_feed_message(1, 0, order(1, 1.0))
    new_message = make_feed_message(3, 5000, order(3, 1.0))
    for messages in (
        [old_message, new_message],
        [old_message, new_message, make_feed_message(2, 1, order(2, 1.0))],
    ):
        order_log_df = streaming.stream_clean_orders(
            spark, shop.add(order_feed=messages).source, target
        )
    assert to_multiset(order_log_df, "message_id") == {(1,): 1, (2,): 1, (3,): 1}


def test_running_stream_picks_up_new_files(spark, shop, target, monkeypatch):
    shop.add(order_feed=[make_feed_message(1, 0, order(1, 1.0))])
    original_commit = Load.commit
    hours = itertools.count(10, 10)
    marker_file = shop.folder / "complete.txt"

    def commit_and_advance_feed(txn):
        snapshot = original_commit(txn)
        if not snapshot.read("orphan_alerts", like="message_id bigint").isEmpty():
            raise OSError("stopped on purpose")
        hour = next(hours)
        assert hour < 200
        shop.add(customer_feed=[make_feed_message(hour, hour, customer(9))])
        marker_file.write_text(feed_timestamp(hour).isoformat())
        return snapshot

    monkeypatch.setattr(Load, "commit", commit_and_advance_feed)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        options = StreamOptions(interval="1 second")
        streaming.stream_orphan_alerts(
            spark, shop.source, target, options, completeness_file=str(marker_file)
        )
    assert to_multiset(
        Warehouse(spark, target).read("orphan_alerts"), "message_id"
    ) == {(1,): 1}


def test_landed_files_are_loaded_exactly_once(spark, tmp_path, target, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a+b 100%.csv").write_bytes(
        f"{ORDER_EXPORT_HEADER}\r\n1,2,,5,,\r\n1,2,,5,,\r\n2,2,,-5,,\r\nbroken\r\n".encode()
    )
    (landing_dir / "_unfinished.csv").write_text("3,2,,5")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, 0, published=True)
        streaming.load_landed_order_files(spark, str(landing_dir), target)

    (landing_dir / "old and empty.csv").write_text(f"{ORDER_EXPORT_HEADER}\n\n")
    os.utime(landing_dir / "old and empty.csv", (1e9, 1e9))
    audit_df = streaming.load_landed_order_files(spark, str(landing_dir), target)
    assert to_multiset(audit_df) == {
        ("a+b 100%.csv", 3, 1, 2): 1,
        ("old and empty.csv", 0, 0, 0): 1,
    }
    assert to_multiset(
        Warehouse(spark, target).read(LANDED_ORDERS), "order_id", "status"
    ) == {(1, None): 2, (2, None): 1}
    assert list(to_multiset(Warehouse(spark, target).read(LANDED_REJECTS))) == [
        ("a+b 100%.csv", "broken", "bad_shape")
    ]


def test_multipart_export_has_one_audit_row_regardless_of_file_name(spark, tmp_path):
    names = ["_b.csv", "north/c+d 100%.csv", None]
    landing_dir = str(tmp_path / "landing")
    df = create_small_dataframe(
        spark,
        [(name, "1,2,,5,,") for name in names] * 2,
        "file_name string, line string",
    )
    df.write.partitionBy("file_name").text(landing_dir)
    audit_df = streaming.load_landed_order_files(
        spark, landing_dir, options=StreamOptions(files_per_batch=5)
    )
    assert to_multiset(audit_df) == {(name, 2, 0, 2): 1 for name in names}
