"""Tests that compare each job with its reference SQL on dirty, sample and empty sources."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.jobs import JOBS
from ordermill.sources.schemas import EXTRACT_TABLES, OPTIONAL_COLUMNS
from tests.shop import Shop, make_boundary_value_tables, generate_dirty_tables
from tests.support import assert_matches_sql, to_multiset, get_reference_sql

WITH_SQL = [job for job in JOBS if get_reference_sql(job)]
WITHOUT_SQL = [job for job in JOBS if job not in (*WITH_SQL, "load_landed_order_files")]
CORE_JOBS = (
    "etl_full_refresh",
    "etl_csv_fallback",
    "clv_report",
    "data_quality_report",
)


@pytest.fixture(scope="module")
def reshaped_source(tmp_path_factory):
    """Return a dirty source with schema drift in its extract tables.

    Optional columns are dropped, and extra columns with dotted or collision-prone names are added.
    """
    shop = Shop(tmp_path_factory.mktemp("reshaped")).add(**generate_dirty_tables())
    for file in (
        file
        for table_name in EXTRACT_TABLES
        for file in shop.folder.glob(f"{table_name}.parquet/*")
    ):
        table = pq.read_table(file)
        table = table.drop_columns(
            [name for name in OPTIONAL_COLUMNS if name in table.column_names]
        )
        for name in ("ship.to", "count", "value", "day", "month", "part", "position"):
            table = table.append_column(name, pa.array(["x"] * len(table), pa.string()))
        pq.write_table(table, file)
    return shop.source


def assert_no_nan_or_inf(df):
    rows = to_multiset(df)
    assert rows
    assert not any("NaN" in row or math.inf in row for row in rows)


def mark_non_core_jobs_exhaustive(jobs):
    return [
        pytest.param(job, marks=() if job in CORE_JOBS else pytest.mark.exhaustive)
        for job in jobs
    ]


@pytest.mark.parametrize("job", WITH_SQL)
def test_matches_sql_on_dirty_data(spark, odd_source, job):
    assert_matches_sql(JOBS[job](spark, odd_source), get_reference_sql(job), odd_source)


@pytest.mark.parametrize("job", mark_non_core_jobs_exhaustive(WITH_SQL))
def test_matches_sql_on_dirty_data_without_broadcast_joins(
    spark, odd_source, no_broadcast, job
):
    assert_matches_sql(JOBS[job](spark, odd_source), get_reference_sql(job), odd_source)


@pytest.mark.parametrize("job", mark_non_core_jobs_exhaustive(WITH_SQL))
def test_matches_sql_on_sample_data(spark, sample, job):
    assert_matches_sql(JOBS[job](spark, sample), get_reference_sql(job), sample)


@pytest.mark.parametrize("job", mark_non_core_jobs_exhaustive(WITH_SQL))
def test_matches_sql_on_empty_tables(spark, shop, job):
    assert_matches_sql(
        JOBS[job](spark, shop.source), get_reference_sql(job), shop.source
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", WITH_SQL + WITHOUT_SQL)
def test_handles_boundary_values(spark, shop, job):
    source = (
        shop.add(**generate_dirty_tables(seed=4))
        .add(**make_boundary_value_tables())
        .source
    )
    if get_reference_sql(job):
        assert_matches_sql(JOBS[job](spark, source), get_reference_sql(job), source)
    else:
        assert_no_nan_or_inf(JOBS[job](spark, source))


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", WITH_SQL + WITHOUT_SQL)
def test_handles_extract_schema_drift(spark, reshaped_source, job):
    assert to_multiset(JOBS[job](spark, reshaped_source))


@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_estimates_have_no_nan_or_inf_on_dirty_data(spark, odd_source, job):
    assert_no_nan_or_inf(JOBS[job](spark, odd_source))


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_estimates_on_dirty_and_empty_data_without_broadcast_joins(
    spark, odd_source, shop, no_broadcast, job
):
    dirty_result_df = JOBS[job](spark, odd_source)
    empty_result_df = JOBS[job](spark, shop.source)
    assert_no_nan_or_inf(dirty_result_df)
    assert empty_result_df.dtypes == dirty_result_df.dtypes
    assert empty_result_df.isEmpty()
