import itertools

import pytest
from pyspark.sql import functions as F

from ordermill.operators import joins
from ordermill.operators.joins import (
    fits_broadcast,
    find_frequent_values,
    join_lookup,
    find_unmatched_rows,
)
from tests.support import to_multiset, get_physical_plan

ROWS = 24_000
JOIN_CASES = list(
    itertools.product(["inner", "left", "left_semi", "left_anti"], [False, True])
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 7 and a sixth are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(ROWS, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(
        F.nullif("id", F.lit(0)).alias("key"), (F.col("id") * 2).alias("value")
    )


def assert_equals_plain_join(df, lookup_df, how, match_nulls):
    lookup_df = lookup_df.union(lookup_df.filter("key = 7"))
    condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if match_nulls
        else F.col("key") == F.col("other")
    )
    expected_df = df.join(lookup_df.toDF("other", "value"), condition, how).drop(
        "other"
    )
    assert to_multiset(
        join_lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(("how", "match_nulls"), JOIN_CASES)
def test_shuffle_join_matches_plain_join(
    no_broadcast, skewed, lookup, how, match_nulls
):
    assert_equals_plain_join(skewed, lookup, how, match_nulls)


@pytest.mark.parametrize(("how", "match_nulls"), JOIN_CASES)
def test_small_input_prefilters_large_lookup_with_semi_join(
    spark, skewed, lookup, capsys, how, match_nulls
):
    large_lookup_df = lookup.union(spark.range(10_000, 1_000_000).select("id", "id"))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        join_lookup(skewed, large_lookup_df, ["key"], how), capsys
    )
    assert_equals_plain_join(skewed, large_lookup_df, how, match_nulls)


def test_hot_and_null_keys_are_distributed_across_partitions(
    no_broadcast, tiny_partitions, skewed, lookup
):
    df = skewed.withColumn(
        "payload", F.md5(F.monotonically_increasing_id().cast("string"))
    )
    joined_df = join_lookup(df, lookup, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    assert max(to_multiset(joined_df, "task").values()) < ROWS / 4


def test_chained_lookups_do_not_evaluate_input_eagerly(no_broadcast, skewed, lookup):
    failing_df = skewed.withColumn(
        "key", F.raise_error("computed too early").cast("long")
    )
    join_lookup(
        join_lookup(failing_df, lookup, ["key"]),
        lookup.toDF("value", "more"),
        ["value"],
    )


def test_small_lookup_without_statistics_is_broadcast_after_size_check(spark, capsys):
    lookup_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1, "one")], 1), "id bigint, name string"
    )
    assert not fits_broadcast(lookup_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(spark.range(10**9), lookup_df, ["id"], "left"), capsys
    )


def test_fits_broadcast_uses_session_threshold(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))


def test_unmatched_rows_include_null_keys(no_broadcast, skewed, lookup):
    assert to_multiset(find_unmatched_rows(skewed, lookup, "key")) == to_multiset(
        skewed.join(lookup, "key", "left_anti")
    )


def test_frequent_values_use_tree_aggregation_and_exclude_nulls(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "SKETCHES_PER_TASK", 4)
    frequent_df = find_frequent_values(skewed, F.col("key"), 0.01)
    assert (
        get_physical_plan(frequent_df, capsys).count("partial_approx_top_k_combine")
        == 3
    )
    (result,) = frequent_df.collect()
    assert (result.value, result.all_rows) == (7, ROWS * 5 / 6)
    assert result.rows == pytest.approx(ROWS / 3, abs=ROWS * 0.0025)
