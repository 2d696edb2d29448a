"""Tests that jobs grouping by customer scale their task count with input size to bound per-task memory."""

import math
import re
import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.operators import joins
from ordermill.operators.orders import customer_days, customer_months
from ordermill.plans import predictions, reports
from ordermill.plans.cleaned import read_facts
from tests.shop import order
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    get_reference_sql,
)

ORDERS, ROWS_PER_TASK = 240, 10


@pytest.fixture
def source(shop):
    """Return a source with orders for 60 customers in 2023 and 2024, at most one per customer and month."""

    def make_order(order_id):
        customer_id, order_index = divmod(order_id, 4)
        year_offset, month_index = divmod(
            customer_id % 12 + order_index * (1 + customer_id % 4), 12
        )
        order_date = f"{2023 + year_offset}-{month_index + 1:02}-15"
        status = ("paid", "open", None)[order_id % 3]
        return order(
            order_id,
            5.0 + order_id,
            "USD",
            order_date,
            customer_id=customer_id,
            status=status,
        )

    return shop.add(
        raw_orders=[make_order(order_id) for order_id in range(ORDERS)]
    ).source


@pytest.fixture
def in_small_tasks(spark, source, monkeypatch):
    """Provide a runner that lowers ROWS_PER_TASK and returns a job's result and its maximum task count per stage."""

    def run_job(job):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_df = job(spark, source)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = (
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return result_df, max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    return run_job


def test_revenue_rollup_bounds_rows_per_task(source, in_small_tasks):
    rollup_df, max_tasks = in_small_tasks(reports.revenue_rollup)
    assert max_tasks >= ORDERS / ROWS_PER_TASK
    assert_matches_sql(rollup_df, get_reference_sql("revenue_rollup"), source)


def test_churn_predictions_are_unchanged_with_bounded_task_size(
    spark, source, in_small_tasks
):
    expected = sorted(predictions.predict_customer_churn(spark, source).collect())
    actual_df, max_tasks = in_small_tasks(predictions.predict_customer_churn)
    assert max_tasks >= ORDERS / ROWS_PER_TASK
    assert len(expected) == 60
    assert sorted(actual_df.collect()) == [
        (key, pytest.approx(prob), churned) for key, prob, churned in expected
    ]


def test_spend_predictions_are_unchanged_with_bounded_task_size(
    spark, source, in_small_tasks
):
    expected = sorted(predictions.predict_customer_spend(spark, source).collect())
    actual_df, max_tasks = in_small_tasks(predictions.predict_customer_spend)
    assert max_tasks >= ORDERS / ROWS_PER_TASK
    assert len(expected) == 60
    assert sorted(actual_df.collect()) == [
        (key, pytest.approx(predicted), observed)
        for key, predicted, observed in expected
    ]


@pytest.mark.parametrize("periods", [customer_days, customer_months])
def test_orders_are_shuffled_into_bounded_partitions_before_aggregation(
    spark, source, monkeypatch, capsys, periods
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
    totals_df = periods(read_facts(spark, source))
    plan = get_physical_plan(totals_df, capsys)
    assert (
        re.search(r"^\(\d+\) (Exchange|\w*Aggregate)", plan, re.MULTILINE)[1]
        == "Exchange"
    )
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))
        >= ORDERS / ROWS_PER_TASK
    )
    totals_with_partition_id = totals_df.withColumn(
        "task", F.spark_partition_id()
    ).toArrow()
    assert to_multiset(totals_with_partition_id, "num_orders") == {(1,): ORDERS}
    assert len(to_multiset(totals_with_partition_id, "customer_id", "task")) == 60
    assert (
        max(to_multiset(totals_with_partition_id, "task").values()) <= 4 * ROWS_PER_TASK
    )


def test_day_spanning_multiple_partitions_aggregates_to_one_exact_total(spark):
    fact_df = spark.range(ORDERS, numPartitions=12).select(
        F.lit(1).alias("customer_id"),
        F.lit("2024-03-04").alias("order_date"),
        F.lit(0.100001).alias("usd_amount"),
    )
    assert customer_days(fact_df).collect() == [
        (1, date(2024, 3, 4), ORDERS, Decimal("24.00024"))
    ]


def test_non_monetary_report_skips_usd_conversion(spark, shop):
    shop.add(raw_orders=[order(1, math.inf), order(2, 5.0, order_date="2024-03-06")])
    assert reports.repeat_purchase_survival(spark, shop.source).collect() == [
        (2024, 2, 1, 1, 0.0)
    ]
