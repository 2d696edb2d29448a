import random
from collections import Counter

from pyspark.sql import functions as F

from ordermill.operators.changes import (
    BATCH_COLUMN,
    compute_running_totals,
    select_upserts,
)
from ordermill.sources.literals import create_small_dataframe
from tests.support import to_multiset

STORED = {1: 5, 2: 9, None: 3}


def generate_change_batches():
    rng = random.Random(5)
    return [
        (rng.choice([None, *range(1, 9)]), rng.randrange(10), batch)
        for batch in range(1, 7)
        for _ in range(8)
    ]


def create_stored_and_changes_dfs(spark):
    stored_df = create_small_dataframe(spark, STORED.items(), "key int, value bigint")
    return stored_df, create_small_dataframe(
        spark,
        generate_change_batches(),
        f"key int, value bigint, {BATCH_COLUMN} bigint",
    )


def test_multi_batch_upserts_match_sequential_processing(spark):
    state, expected = dict(STORED), {}
    for key, value, batch in generate_change_batches():
        if value > state.get(key, -1):
            state[key] = expected[key, batch] = value
    upserts_df = select_upserts(
        *create_stored_and_changes_dfs(spark), ["key"], [F.desc("value")]
    )
    assert to_multiset(upserts_df, "key", BATCH_COLUMN, "value") == {
        (*change, value): 1 for change, value in expected.items()
    }


def test_computes_running_totals_per_batch(spark):
    state, expected = Counter(STORED), {}
    for key, value, batch in generate_change_batches():
        state[key] += value
        expected[key, batch] = state[key]
    totals_df = compute_running_totals(*create_stored_and_changes_dfs(spark), ["key"])
    assert to_multiset(totals_df, "key", BATCH_COLUMN, "value") == {
        (*change, total): 1 for change, total in expected.items()
    }
