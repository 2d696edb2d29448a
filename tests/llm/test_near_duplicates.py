import itertools
import random
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import near_duplicates
from ordermill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ordermill.llm.order_minhash import (
    SimilarityConfig,
    is_within_edit_distance,
    sketch_texts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_utf8, random_text
from tests.operators.test_identity import edit_distance
from tests.support import to_multiset


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def brute_force_clusters(texts):
    shingles = [
        list(zip(*(text.split()[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    counts, labels = list(map(Counter, shingles)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        left, right, min_label, max_label = (
            shingles[i],
            shingles[j],
            *sorted([labels[i], labels[j]]),
        )
        overlap = (counts[i] & counts[j]).total()
        if min_label != max_label and 9 * overlap >= 4 * (len(left) + len(right)):
            if 5 * edit_distance(left, right) <= len(left) + len(right) - overlap:
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def sketch_match_rate(left_text, right_text, num_sketches=2000):
    left, right = sketch_texts(
        to_utf8([left_text, right_text]), SimilarityConfig(sketches=num_sketches)
    )
    return np.mean(left == right)


def test_banded_alignment_matches_full_edit_distance():
    rng = random.Random(0)
    for _ in range(400):
        left = rng.choices(range(rng.choice([2, 50])), k=rng.randint(0, 90))
        right = [
            item
            for original in left
            for item in rng.choice([[original]] * 12 + [[], [1], [original, 0]])
        ]
        if rng.random() < 0.2:
            right = rng.choices(range(2), k=rng.randint(0, 9))
        distance = edit_distance(left, right)
        sequences = [np.array(side, np.uint64) for side in (left, right)]
        assert is_within_edit_distance(*sequences, distance)
        assert is_within_edit_distance(*sequences, distance + 3)
        assert not distance or not is_within_edit_distance(*sequences, distance - 1)


def test_sketches_depend_on_content_order_and_repetition():
    first = random_text(1, 404)
    second = random_text(2, 404)
    assert sketch_match_rate(first, f"{first} {random_text(3, 100)}") == pytest.approx(
        0.8**4, abs=0.04
    )
    assert sketch_match_rate(f"{first} {second}", f"{second} {first}") == pytest.approx(
        2 / 2**4, abs=0.03
    )
    assert sketch_match_rate(first, f"{first} {first}") < 0.1
    assert sketch_match_rate(first, second) == 0


@pytest.mark.parametrize("block_weight", [128, 3])
def test_clusters_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, block_weight
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 1)
    hot_bucket_texts = [
        apply_random_edits(random_text(1, 120), 1 + seed % 5, seed)
        for seed in range(90)
    ]
    variants = [
        apply_random_edits(random_text(seed, 90), num_edits, num_edits)
        for seed in range(2, 12)
        for num_edits in range(4)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=random_text(20, 130),
        )
    )
    shared_prefix_texts = [
        f"{random_text(21, 100)} {random_text(seed, 35)}" for seed in range(100, 140)
    ]
    reordered_texts = [
        f"{random_text(22, 100)} {random_text(23, 100)}",
        f"{random_text(23, 100)} {random_text(22, 100)}",
    ]
    boundary_cases = [
        random_text(24, 84),
        random_text(24, 104),
        random_text(25, 83),
        random_text(25, 104),
    ]
    boundary_cases += [
        f"{random_text(26, 10)} {random_text(27, 84)}",
        random_text(27, 94),
    ]
    shared_prefix_texts += [
        random_text(28, 100),
        *(
            f"{random_text(28, 100)} {random_text(seed, 14 + seed % 14)}"
            for seed in range(200, 240)
        ),
    ]
    for index, suffix_length in enumerate([10, 11, 13, 14, 20]):
        base_text = f"{random_text(29, 100)} {random_text(30 + index, suffix_length)}"
        variants += [
            apply_random_edits(base_text, seed % 3, 100 * index + seed)
            for seed in range(8)
        ]
    texts = [
        *hot_bucket_texts,
        *variants,
        *edit_chain,
        *shared_prefix_texts,
        apply_random_edits(shared_prefix_texts[0], 1, 0),
        *reordered_texts,
        *boundary_cases,
        *[hot_bucket_texts[3]] * 50,
    ]
    expected = brute_force_clusters(texts)
    clusters_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert set(to_multiset(clusters_df)) == {
        (i, label, expected.count(label), i == label)
        for i, label in enumerate(expected)
    }


@pytest.fixture
def sent(monkeypatch):
    """Record the number of texts sent to each cell for verification."""
    original_verified_links = near_duplicates._verified_links
    cell_sizes = []

    def record_cell_sizes(cells_df, *args):
        cell_sizes.extend(to_multiset(cells_df, "neighbourhood", "cell").values())
        return original_verified_links(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", record_cell_sizes)
    return cell_sizes


def test_replication_is_bounded_for_large_clusters_templates_and_quotes(spark, sent):
    original = random_text(1, 150)
    template = random_text(2, 130)
    passage = random_text(3, 80)
    large_cluster = [
        f"{apply_random_edits(original, 1, seed)} {seed}" for seed in range(4000)
    ]
    templated_texts = [
        f"{template} {' '.join(f'{seed}x{field}' for field in range(20))}"
        for seed in range(4000)
    ]
    quoting_texts = [f"{passage} {random_text(seed, 40)}" for seed in range(10, 4010)]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate([*large_cluster, *templated_texts, *quoting_texts]))
    )
    assert to_multiset(clusters_df, "class_size") == {(4000,): 4000, (1,): 8000}
    assert max(sent) < 200
    assert sum(sent) < 2 * 12_000


def test_templated_near_duplicates_avoid_all_pairs_comparison(spark, sent):
    templated_texts = [
        f"{random_text(2, 130)} {' '.join(f'{seed}x{field}' for field in range(20))}"
        for seed in range(4000)
    ]
    clusters_df = find_near_duplicates(
        documents(
            spark,
            enumerate(
                [*templated_texts, *(f"{text} again" for text in templated_texts)]
            ),
        )
    )
    assert to_multiset(clusters_df, "class_size") == {(2,): 8000}
    assert sum(sent) < 3 * 8000


def test_replication_is_bounded_for_two_similar_clusters_with_outliers(spark, sent):
    base_texts = [f"{random_text(1, 130)} {random_text(seed, 22)}" for seed in (2, 3)]
    clustered_texts = [
        f"{base_text} {index}x{seed}"
        for index, base_text in enumerate(base_texts)
        for seed in range(4000)
    ]
    outliers = [
        apply_random_edits(base_text, 7, seed)
        for base_text in base_texts
        for seed in range(20)
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate([*clustered_texts, *outliers]))
    )
    assert to_multiset(clusters_df.filter("doc_id < 8000"), "class_id") == {
        (0,): 4000,
        (4000,): 4000,
    }
    assert sum(sent) < 3 * 8000


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_text = random_text(1, 30_000)
    short_text = random_text(2, 50)
    canonical_rows = [
        *enumerate(EDGE_CASE_TEXTS[1:]),
        (20, long_text),
        (30, "Two words"),
        (30, short_text),
        (None, random_text(3, 50)),
    ]
    duplicate_rows = [
        (15, None),
        (21, apply_random_edits(long_text, 100, 0)),
        (20, long_text),
        (31, "two, WORDS!"),
        (None, short_text),
    ]
    schema = "doc_id bigint, text string, digest string"
    df = documents(
        spark,
        [
            *((*row, "z") for row in duplicate_rows),
            *((*row, "a") for row in canonical_rows),
        ],
        schema,
    )
    assert to_multiset(drop_near_duplicates(df)) == Counter(
        (*row, "a") for row in canonical_rows
    )
