import pytest
from pyspark.sql import functions as F

from ordermill.operators.sampling import stratified_sample
from tests.support import to_multiset


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a small null stratum and a large stratum in which half the rows are duplicates."""
    row_id = F.col("id")
    return spark.range(4030).select(
        F.when(row_id >= 30, "large").alias("stratum"),
        F.when(row_id % 2 == 1, row_id).alias("value"),
    )


def test_samples_each_stratum_up_to_limit_without_replacement(rows):
    sample_df = stratified_sample(rows, "stratum", 200, seed=1)
    assert to_multiset(sample_df, "stratum", "stratum_rows") == {
        ("large", 4000): 200,
        (None, 30): 30,
    }
    assert to_multiset(sample_df, "stratum", "value") <= to_multiset(rows)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(rows):
    assert (
        75
        <= to_multiset(
            stratified_sample(rows, "stratum", 200, seed=2), "stratum", "value"
        )["large", None]
        <= 125
    )


def test_sample_depends_on_seed_but_not_partitioning(rows):
    sample = to_multiset(stratified_sample(rows, "stratum", 50, seed=3))
    assert (
        to_multiset(stratified_sample(rows.repartition(5), "stratum", 50, seed=3))
        == sample
    )
    assert to_multiset(stratified_sample(rows, "stratum", 50, seed=4)) != sample
