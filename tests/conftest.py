"""Shared fixtures for the Spark session and test data sources."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.session import build_session
from tests.shop import Shop, generate_dirty_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Disable checksum files and _SUCCESS markers because Hadoop spawns a process for every local file it creates.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so that small partitions are not coalesced and tests can inspect the row distribution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture
def tiny_partitions(spark):
    """Scale down AQE's advisory partition size and skew threshold for small test data."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def writes_reading(monkeypatch):
    """Return a function that counts the Parquet writes so far, including intermediate ones, that read from a path."""
    inputs_per_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        inputs_per_write.append(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda path: sum(
        any(path in file for file in files) for files in inputs_per_write
    )


@pytest.fixture(scope="session")
def sample():
    """Path to the sample source of about 40,000 orders, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """A small source with nulls, duplicates, malformed values and hot keys. Tests must not modify it."""
    return Shop(tmp_path_factory.mktemp("odd")).add(**generate_dirty_tables()).source


@pytest.fixture
def shop(tmp_path):
    """A source with empty tables for a test to populate."""
    return Shop(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")
