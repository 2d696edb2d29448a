import pytest
from pyspark.sql import functions as F

from ordermill.operators.star import UNKNOWN_KEY, find_key_violations
from ordermill.plans.load import build_order_star, star
from ordermill.plans.load.sql import ORDERS_WITH_CUSTOMER_VERSIONS_SQL
from ordermill.sources.literals import create_small_dataframe
from ordermill.warehouse import Warehouse
from tests.shop import customer, add_sequence_numbers, order
from tests.support import assert_matches_sql, to_multiset


def test_orders_join_to_customer_version_as_of_order_date(spark, shop, target):
    versions = [
        customer(1, "2023-01-10"),
        customer(1, "2023-06-01", full_name="Orla Oakes"),
        customer(2, "soon"),
    ]
    order_dates = ["2023-01-09", "2023-01-10", "2023-05-31", "2023-06-01", "2023-02-30"]
    orders = [
        order(order_id, 5.0, order_date=day, note="gift")
        for order_id, day in enumerate(order_dates)
    ]
    orders += [
        order(10, 5.0, customer_id=2),
        order(11, 5.0, order_date=None, customer_id=None),
        orders[0],
    ]
    shop.add(raw_customers=add_sequence_numbers("row_seq", versions), raw_orders=orders)

    assert to_multiset(
        build_order_star(spark, shop.source, target),
        "order_id",
        "link_type",
        "version",
        "full_name",
    ) == {
        (0, "early", 1, "Orla Finch"): 2,
        (1, "in_period", 1, "Orla Finch"): 1,
        (2, "in_period", 1, "Orla Finch"): 1,
        (3, "in_period", 2, "Orla Oakes"): 1,
        (4, "undated", 2, "Orla Oakes"): 1,
        (10, "unknown", None, None): 1,
        (11, "unknown", None, None): 1,
    }
    assert to_multiset(Warehouse(spark, target).read(star.STAR_ORDERS), "note") == {
        ("gift",): 6,
        (None,): 2,
    }


def test_dirty_data_gets_one_surrogate_key_per_version_regardless_of_partitioning(
    spark, odd_source, request
):
    baseline_df = build_order_star(spark, odd_source)
    assert_matches_sql(
        baseline_df.drop("customer_key"), ORDERS_WITH_CUSTOMER_VERSIONS_SQL, odd_source
    )
    known_keys = to_multiset(
        baseline_df.filter(F.col("customer_key") != UNKNOWN_KEY),
        "customer_key",
        "customer_id",
        "version",
    )
    assert (
        len(known_keys)
        == len({row[0] for row in known_keys})
        == len({row[1:] for row in known_keys})
    )

    request.getfixturevalue("no_broadcast")
    request.getfixturevalue("fixed_partitions")
    assert to_multiset(build_order_star(spark, odd_source)) == to_multiset(baseline_df)


def test_empty_source_produces_only_unknown_member(spark, shop, target):
    assert build_order_star(spark, shop.source, target).isEmpty()
    assert to_multiset(
        Warehouse(spark, target).read(star.STAR_CUSTOMERS), "customer_key"
    ) == {(UNKNOWN_KEY,): 1}


def test_missing_duplicate_and_null_keys_are_violations(spark):
    fact_df = create_small_dataframe(
        spark, [(1,), (1,), (2,), (3,), (None,)], "customer_key bigint"
    )
    dimension_df = create_small_dataframe(
        spark, [(1,), (2,), (2,), (4,)], "customer_key bigint"
    )
    assert set(to_multiset(find_key_violations(fact_df, dimension_df))) == {
        (2, 2),
        (3, 0),
        (None, 0),
    }


def test_key_violation_aborts_publish(spark, shop, target, monkeypatch):
    monkeypatch.setattr(
        star,
        "link_facts",
        lambda fact_df, dimension_df: fact_df.withColumn("customer_key", F.lit(9)),
    )
    with pytest.raises(ValueError, match="key 9 names 0 rows"):
        build_order_star(spark, shop.add(raw_orders=[order(1, 5.0)]).source, target)
    assert Warehouse(spark, target).latest_version() == 0
