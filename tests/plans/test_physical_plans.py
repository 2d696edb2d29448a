"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from ordermill.plans import load, quality, rates, reports
from ordermill.plans.cleaned import read_customers, read_facts, read_lifetime_values
from tests.support import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        read_facts,
        load.convert_orders_to_usd,
        rates.convert_orders_last_known_rate,
        quality.dq_unrated_orders,
    ],
)
def test_rate_lookup_uses_broadcast_join_without_shuffling_orders(
    spark, sample, capsys, job
):
    plan = get_physical_plan(job(spark, sample), capsys)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\) Exchange\nInput .*total_amount", plan)


def test_customers_are_partially_deduplicated_before_single_shuffle(
    spark, sample, capsys
):
    plan = get_physical_plan(read_customers(spark, sample), capsys)
    assert count_shuffles(plan) == 1
    assert "row_number(), 1, Partial" in plan


def test_lifetime_value_prunes_columns_and_aggregates_before_join(
    spark, sample, capsys
):
    plan = get_physical_plan(read_lifetime_values(spark, sample), capsys)
    assert "GreaterThan(total_amount,0.0)" in plan
    assert not re.search(r"ReadSchema: .*(note|status|email|phone)", plan)
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 2


@pytest.mark.parametrize(
    "job",
    [
        load.standardize_contacts,
        quality.dq_orphan_orders,
        quality.reconcile_raw_to_facts,
        quality.source_column_profile,
        reports.cohort_retention_curve,
        reports.rolling_daily_revenue,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_source, capsys, job):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(job(spark, odd_source), capsys)
    )
