import threading
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill import warehouse as module
from ordermill.operators.changes import BATCH_COLUMN, DELETED_COLUMN
from ordermill.plans.access import publish_to_catalog
from ordermill.sources.literals import create_small_dataframe
from ordermill.warehouse import Warehouse
from tests.support import to_multiset, get_physical_plan

SCHEMA = "key int, value string"


@pytest.fixture
def warehouse(spark, target):
    instance = Warehouse(spark, target)
    instance.publish(
        "things",
        create_small_dataframe(
            spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], SCHEMA
        ),
    )
    return instance


def upsert(warehouse, *records):
    txn = warehouse.begin()
    changes = [(key, value, value is None) for key, value in records]
    changes_df = create_small_dataframe(
        warehouse.spark, changes, f"{SCHEMA}, {DELETED_COLUMN} boolean"
    )
    txn.upsert("things", txn.as_next_batch(changes_df), ["key"])
    return txn.commit()


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.replace_all({"things": spark.range(2), "others": spark.range(3)})
    assert "others" not in warehouse.snapshot()
    assert warehouse.read("things").count() == 4
    txn.commit()
    assert warehouse.read("things").columns == ["id"]
    assert warehouse.read("others").count() == 3
    assert txn.before.read("things").count() == 4


def test_conflicting_commit_fails_and_leaves_table_unchanged(spark, warehouse):
    stale_txn = warehouse.begin()
    stale_txn.replace("things", spark.range(1))
    warehouse.publish("things", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_txn.commit()
    assert warehouse.read("things").count() == 2


def test_upsert_inserts_updates_and_deletes_without_rewriting_table(warehouse):
    snapshot = upsert(warehouse, (1, "x"), (2, None), (3, "y"), (3, "z"), (None, "n"))
    assert to_multiset(snapshot.read("things")) == Counter(
        [(1, "x"), (3, "y"), (3, "z"), (None, "n")]
    )
    assert (
        snapshot.tables["things"].folders
        == warehouse.snapshot(1).tables["things"].folders
    )


def test_merge_on_read_does_not_shuffle_large_base_table(
    spark, target, no_broadcast, capsys
):
    key_col = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .cast("int")
    )
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        "things",
        spark.range(300).select(key_col.alias("key"), F.lit("old").alias("value")),
    )
    snapshot = upsert(warehouse, (1, "x"), (4, None), (None, "n"))
    assert to_multiset(warehouse.scan_buckets(snapshot.table("things"))[1], "key") == {
        (0,): 100,
        (None,): 100,
    }

    keys_df = create_small_dataframe(spark, [(0,), (1,), (4,), (7,)], "key int")
    for df in (snapshot.read("things"), snapshot.read("things", keys=keys_df)):
        above_first_scan, _, details = get_physical_plan(df, capsys).partition(
            "Scan parquet"
        )
        assert "Exchange" not in above_first_scan
        assert (
            "Bucketed: true"
            in details.partition("(1) Scan parquet")[2].partition("(2)")[0]
        )
    assert to_multiset(snapshot.read("things", keys=keys_df)) == {
        (0, "old"): 100,
        (1, "x"): 1,
        (7, "old"): 1,
    }
    expected = Counter(
        [
            (1, "x"),
            (None, "n"),
            *[(0, "old")] * 100,
            *((key, "old") for key in range(7, 300, 3)),
        ]
    )
    assert to_multiset(snapshot.read("things")) == expected
    publish_to_catalog(spark, target, "merged", ["things"])
    assert (
        to_multiset(spark.table("merged.things"))
        == to_multiset(warehouse.read("things"))
        == expected
    )


def test_key_lookup_evaluates_keys_once(
    spark, warehouse, tmp_path, no_broadcast, writes_reading
):
    upsert(warehouse, (2, "x"), (3, "y"), (4, "gone"))
    snapshot = upsert(warehouse, (3, "z"), (3, "z"), (4, None))
    keys_dir = str(tmp_path / "wanted")
    create_small_dataframe(
        spark, [(key,) for key in (1, 1, 3, 3, 4, 9, None, None)], "key int"
    ).write.parquet(keys_dir)
    keys_df = spark.read.parquet(keys_dir)
    assert to_multiset(snapshot.read("things", keys=keys_df)) == {
        (1, "a"): 2,
        (3, "z"): 2,
        (None, "c"): 1,
    }
    assert writes_reading(keys_dir) == 1
    assert not to_multiset(snapshot.read("things", keys=keys_df.limit(0)))


def test_multi_batch_upsert_applies_one_batch_per_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.upsert(
        "things",
        create_small_dataframe(
            spark, [(2, "x", 2), (2, "y", 3)], f"{SCHEMA}, {BATCH_COLUMN} bigint"
        ),
        ["key"],
    )
    keys_df = create_small_dataframe(spark, [(2,)], "key int")
    assert [
        txn.commit().read("things", keys=keys_df).first().value for _ in range(2)
    ] == ["x", "y"]


@pytest.mark.parametrize("fold_share", [0, 1000])
def test_compaction_preserves_rows(spark, warehouse, monkeypatch, fold_share):
    monkeypatch.setattr(module, "MAX_FOLDERS", 2)
    monkeypatch.setattr(module, "FOLD_SHARE", fold_share)
    for record in [(1, "x"), (2, None), (3, "y"), (3, "z"), (4, "w")]:
        snapshot = upsert(warehouse, record)
    assert len(snapshot.tables["things"].changes) <= 2
    assert to_multiset(snapshot.read("things")) == Counter(
        [(1, "x"), (3, "z"), (4, "w"), (None, "c")]
    )
    assert (2,) in to_multiset(snapshot.read("things", with_deleted=True), "key")


def test_appends_stay_within_max_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(module, "MAX_FOLDERS", 4)
    for i in range(7):
        txn = warehouse.begin()
        txn.append("log", spark.range(i, i + 1))
        snapshot = txn.commit()
    assert len(snapshot.tables["log"].folders) <= 4
    assert to_multiset(snapshot.read("log")) == to_multiset(spark.range(7))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    txn = warehouse.begin()
    txn.replace_partitions("things", warehouse.read("things"), "value")
    original_files = set(txn.commit().read("things").inputFiles())
    txn.replace_partitions(
        "things",
        create_small_dataframe(spark, [(9, "a")], SCHEMA),
        "value",
        only=["a", "b"],
    )
    result_df = txn.commit().read("things")
    assert to_multiset(result_df) == Counter([(9, "a"), (None, "c")])
    assert len(original_files & set(result_df.inputFiles())) == 1


def test_rejects_partial_overwrite_if_unpartitioned_and_compaction_if_partitioned(
    warehouse,
):
    txn = warehouse.begin()
    with pytest.raises(ValueError, match="not stored by value"):
        txn.replace_partitions("things", warehouse.read("things"), "value", only=["a"])
    txn.replace_partitions("things", warehouse.read("things"), "value")
    txn.commit()
    with pytest.raises(ValueError, match="one folder per value"):
        warehouse.begin().compact("things")


def test_expired_and_orphaned_folders_are_listed_but_not_deleted(spark, warehouse):
    warehouse.begin().replace("things", spark.range(1))
    warehouse.publish("things", spark.range(2))
    assert len(warehouse.unused_folders(keep_versions=2)) == 1
    assert [Path(folder).exists() for folder in warehouse.unused_folders()] == [
        True,
        True,
    ]


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    assert warehouse.snapshot().read("nothing", like=SCHEMA).columns == ["key", "value"]
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_concurrent_writes_have_isolated_local_properties(spark, target, monkeypatch):
    barrier = threading.Barrier(2, timeout=60)
    property_by_path = {}

    def write_files(self, df, path, partition_by):
        spark.sparkContext.setLocalProperty("written", path)
        barrier.wait()
        property_by_path[path] = spark.sparkContext.getLocalProperty("written")
        df.write.parquet(path)

    monkeypatch.setattr(Warehouse, "write_files", write_files)
    Warehouse(spark, target).publish_all(
        {"one": spark.range(1), "other": spark.range(2)}
    )
    assert list(property_by_path) == list(property_by_path.values())
