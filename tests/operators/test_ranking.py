import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import (
    compute_value_positions,
    with_previous_value,
    with_ranks,
)
from ordermill.sources.literals import create_small_dataframe
from tests.support import to_multiset


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    values = [None, 0.0, 0.0, 0.0, -1e12, 1e-9]
    values = 60 * values + [round(rng.gauss(50, 1), 2) for _ in range(540)]
    return [(rng.choice(["a", "b", None]), value) for value in values]


def test_value_positions_match_brute_force_counts(spark, records):
    result_df = compute_value_positions(
        create_small_dataframe(spark, records, "g string, x double"), "x", by=["g"]
    )
    expected = set()
    for group, value in records:
        group_values = [x for g, x in records if g == group and x is not None]
        if value is not None:
            expected.add(
                (
                    group,
                    value,
                    group_values.count(value),
                    sum(x < value for x in group_values),
                    len(group_values),
                )
            )
    assert to_multiset(result_df, "g", "x", "ties", "below", "total") == dict.fromkeys(
        expected, 1
    )


def test_ranks_match_global_window_rank(spark, records):
    df = (
        create_small_dataframe(spark, records, "g string, x double")
        .dropna(subset="x")
        .withColumn("y", F.rint("x") % 3)
    )
    ranks = {
        f"{column}_rank": F.rank().over(Window.orderBy(F.desc(column)))
        for column in "xy"
    }
    assert to_multiset(with_ranks(df, x_rank="x", y_rank="y")) == to_multiset(
        df.withColumns(ranks)
    )


def test_previous_value_matches_lag_when_hot_key_spans_partitions(
    spark, fixed_partitions
):
    rng = random.Random(4)
    records = [
        (rng.choice([1, 1, 1, rng.randrange(40)]), time)
        for time in rng.sample(range(9000), 3000)
    ]
    df = create_small_dataframe(spark, records, "key int, time int")
    result_df = with_previous_value(df, "key", ["time"], F.col("time"))
    assert to_multiset(result_df) == to_multiset(
        df.withColumn(
            "previous", F.lag("time").over(Window.partitionBy("key").orderBy("time"))
        )
    )
    assert (
        max(
            to_multiset(
                result_df.select("previous", F.spark_partition_id().alias("task")),
                "task",
            ).values()
        )
        < len(records) / 2
    )
