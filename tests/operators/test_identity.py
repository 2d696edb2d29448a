"""Tests for identity resolution. All names and contact details are synthetic."""

import itertools
import random
from pathlib import Path

import pytest

from ordermill.operators import components
from ordermill.operators.identity import (
    MAX_ACCOUNTS_PER_CONTACT,
    find_similar_names,
    with_cluster_id,
)
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import get_shared_folder
from tests.shop import customer
from tests.support import to_multiset, create_raw_df


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 2)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "é", "🙂"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Limit each task to a few edges per batch to simulate a very large graph."""
    monkeypatch.setattr(components, "LINKS_PER_SHORTCUT", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_connected_components_keep_only_current_iteration_on_disk(
    spark, tiny_tasks, monkeypatch
):
    shared_folder = Path(get_shared_folder(spark))
    original_are_stars = components._are_stars
    folder_counts = []
    existing_folders = set(shared_folder.glob("temporary-*"))

    def are_stars_spy(edges_df):
        folder_counts.append(
            len(set(shared_folder.glob("temporary-*")) - existing_folders)
        )
        return original_are_stars(edges_df)

    monkeypatch.setattr(components, "_are_stars", are_stars_spy)
    assert (
        components.connected_components(
            spark.range(30).selectExpr("id", "id + 1 AS next")
        ).count()
        == 30
    )
    assert len(folder_counts) > 2
    assert set(folder_counts) == {1}


def test_connected_components_handle_long_chains_and_star_graphs(spark, tiny_tasks):
    rng = random.Random(6)
    nodes = rng.sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
        (900, 900),
    ]
    rng.shuffle(edges)
    result_df = components.connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert to_multiset(result_df) == {
        (node, min(group)): 1
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    }


def test_clustering_uses_historical_contacts_and_ignores_placeholders(spark):
    linked = [
        customer(3, "2020-01-01", email=" Old@shop.example"),
        customer(3, "2024-01-01", email="new@shop.example"),
        customer(2, email="old@shop.example", phone="555-010-2030"),
        customer(4, phone="(555) 010 2030"),
    ]
    invalid_contacts = [customer(i, email="nan", phone="555010203") for i in (5, 6)]
    at_limit = [
        customer(100 + i, email="family@shop.example")
        for i in range(MAX_ACCOUNTS_PER_CONTACT)
    ]
    over_limit = [
        customer(200 + i, email="store@shop.example")
        for i in range(MAX_ACCOUNTS_PER_CONTACT + 1)
    ]
    df = create_raw_df(
        spark,
        "raw_customers",
        [*linked, *invalid_contacts, *at_limit, *at_limit, *over_limit],
    )
    cluster_sizes = to_multiset(
        with_cluster_id(df.select("customer_id").distinct(), df), "cluster_id"
    )
    assert {
        cluster: size for (cluster,), size in cluster_sizes.items() if size > 1
    } == {2: 3, 100: MAX_ACCOUNTS_PER_CONTACT}


def test_similar_names_match_brute_force_comparison(spark):
    rng = random.Random(7)
    base_names = [
        "".join(rng.choices("abc", k=length))
        for length in (7, 8, 9, 10, 17, 29, 30, 31, 32, 33, 35, 90)
    ]
    names = [add_typos(rng, base_name) for base_name in base_names for _ in range(8)]
    names += [
        add_typos(rng, "the same long beginning " + "".join(rng.choices("xyz", k=9)))
        for _ in range(160)
    ]
    expected = {
        (left_id, right_id, distance): 1
        for (left_id, left_name), (right_id, right_name) in itertools.combinations(
            enumerate(names), 2
        )
        if min(len(left_name), len(right_name)) >= 8
        and abs(len(left_name) - len(right_name)) <= 2
        if (distance := edit_distance(left_name, right_name)) <= 2
    }
    accounts = [
        customer(i, full_name=rng.choice([name, f" {name.upper()}\t"]))
        for i, name in enumerate(names)
    ]
    accounts += [customer(None, full_name=names[20]), customer(-1, full_name=None)]
    assert (
        to_multiset(find_similar_names(create_raw_df(spark, "raw_customers", accounts)))
        == expected
    )
