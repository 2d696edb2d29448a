"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from ordermill.plans import quality, reports
from ordermill.plans.load.sql import FACTS_SQL, VALID_ORDERS_SQL
from ordermill.plans.reports.sql import CLV_REPORT_SQL
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["sample", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_five_percent(spark, source):
    active_customers = defaultdict(set)
    for currency, day, customer_id in to_multiset(
        run_sql(VALID_ORDERS_SQL, source), "currency_code", "order_day", "customer_id"
    ):
        if day and customer_id is not None:
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                active_customers[currency or "USD", period].add(customer_id)
    actual = {
        (currency, period): count
        for currency, period, count in reports.approx_active_customers(
            spark, source
        ).collect()
    }
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in active_customers.items()}, rel=0.05, abs=2
    )


def test_heavy_hitters_include_all_frequent_and_no_infrequent_customers(spark, source):
    counts = to_multiset(
        run_sql(
            "SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL", source
        )
    )
    total = counts.total()
    actual = reports.approx_heavy_customers(spark, source).collect()
    assert {key for key, count in counts.items() if count >= total / 1000} <= {
        (row.customer_id,) for row in actual
    }
    for customer_id, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            counts[customer_id,] >= total / 2000 >= abs(estimate - counts[customer_id,])
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    values = defaultdict(list)
    for row in run_sql(
        f"{CLV_REPORT_SQL} ORDER BY lifetime_value_usd", source
    ).to_pylist():
        for cohort in (row["customer_cohort"] or "unknown", "all"):
            values[cohort].append(row["lifetime_value_usd"])
    actual = reports.approx_clv_percentiles(spark, source).collect()
    assert len(actual) == 4 * len(values)
    for cohort, percentile, size, value in actual:
        lower_rank = bisect_left(values[cohort], value)
        upper_rank = bisect_right(values[cohort], value)
        assert size == len(values[cohort])
        assert lower_rank < upper_rank
        assert 100 * lower_rank <= (percentile + 1) * size
        assert 100 * upper_rank >= (percentile - 1) * size


def test_audit_sample_is_representative_of_each_currency(spark, source):
    facts = run_sql(FACTS_SQL, source)
    sample = quality.audit_sample_by_currency(spark, source).toArrow()
    columns = sample.column_names[:-1]
    assert to_multiset(sample, *columns) <= to_multiset(facts, *columns)
    expected_sizes = {
        (currency, size): min(size, 100)
        for (currency,), size in to_multiset(facts, "currency_code").items()
    }
    assert to_multiset(sample, "currency_code", "stratum_rows") == expected_sizes

    strata = dict(list(facts.to_pandas().groupby("currency_code")))
    for currency, stratum_sample in sample.to_pandas().groupby("currency_code"):
        amounts = np.sort(strata[currency].total_amount)
        sampled_amounts = np.sort(stratum_sample.total_amount)
        cdf_diffs = np.searchsorted(amounts, amounts) / len(amounts) - np.searchsorted(
            sampled_amounts, amounts
        ) / len(sampled_amounts)
        assert np.abs(cdf_diffs).max() <= 0.25
