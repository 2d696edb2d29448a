import itertools
import random
from collections import Counter

import pytest

from ordermill.llm.order_minhash import SimilarityConfig
from ordermill.llm.reach import compute_overlap_bounds
from tests.llm.corpus import documents, random_text
from tests.llm.test_near_duplicates import apply_random_edits


def test_overlap_bounds_never_underestimate_and_are_exact_for_singletons(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(
            f"{random_text(node % 3, 40)} {random_text(10 + node % 20, 15)}",
            node % 4,
            node,
        )
        for node in range(120)
    ]
    components = [
        node if rng.random() < 0.1 else 1000 + node % 20 for node in range(120)
    ]
    rows = zip(itertools.count(), components, map(str.encode, texts))
    df = documents(
        spark, rows, "node bigint, component bigint, text binary"
    ).repartition(3)
    bounds = compute_overlap_bounds(
        df.drop("component"), df, SimilarityConfig()
    ).collect()

    shingle_counts = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    shingles = [
        {
            (shingle, occurrence)
            for shingle, count in counts.items()
            for occurrence in range(count)
        }
        for counts in shingle_counts
    ]
    assert sorted(row.node for row in bounds) == list(range(120))
    for node, size, bound in bounds:
        external_shingles = (
            shingle_set
            for shingle_set, component in zip(shingles, components, strict=True)
            if component != components[node]
        )
        exact_bound = (
            2.25 * len(shingles[node] & set().union(*external_shingles)) - size
        )
        assert size == len(shingles[node])
        assert (
            bound == pytest.approx(exact_bound, abs=1e-6)
            if components[node] == node
            else bound >= exact_bound
        )
    assert (
        sum(bound < size for node, size, bound in bounds if components[node] != node)
        > 30
    )
