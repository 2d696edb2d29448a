from pyspark.sql import functions as F

from ordermill.operators import copies
from ordermill.sources.literals import create_small_dataframe
from tests.support import to_multiset


def test_undo_join_fanout_preserves_source_duplicates(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK", 4)
    df = create_small_dataframe(
        spark,
        [("a", 1)] * 2 + [("b", 2)] * 2 + [(None, 3)] * 27,
        "value string, factor bigint",
    )
    assert to_multiset(copies.undo_join_fanout(df, "factor"), "value") == {
        ("a",): 2,
        ("b",): 1,
        (None,): 9,
    }


def test_deduplicates_hot_key_to_one_row_per_partition(spark):
    df = spark.range(9000, numPartitions=3).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    assert to_multiset(copies.dedup_within_partitions(df, "key")) == dict.fromkeys(
        to_multiset(df), 1
    ) | {(0,): 3}


def test_row_hash_distinguishes_null_positions(spark):
    df = create_small_dataframe(
        spark, [(1, None), (None, 1), (None, 1)], "a int, b int"
    )
    assert sorted(to_multiset(df.select(copies.row_hash(df.schema))).values()) == [1, 2]
