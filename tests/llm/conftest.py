"""Use a low partition count to speed up the many small Spark jobs in these tests."""

import pytest


@pytest.fixture(autouse=True)
def three_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
