import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import quality_classifier
from ordermill.llm.boosting import sigmoid
from ordermill.llm.network import fit_network, fit_temperature
from ordermill.llm.quality_classifier import (
    fit_quality_classifier,
    fit_word_vectors,
    pool,
    score_quality,
)
from ordermill.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    count_statistics,
    fit_quality_rules,
)
from ordermill.llm.training import sample_training_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    to_utf8,
    random_strings,
    make_edge_case_rows,
    random_text,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id bigint, quality int"


def statistics_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_match_brute_force():
    texts = [
        *random_strings(["a b c ", "a b c ", "é\u00a0#", "\n", "\r", "<"], 400, 30),
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    counts = count_statistics(to_utf8(texts))
    assert np.column_stack([counts[name] for name in REPORTED_COUNTS]).tolist() == list(
        map(statistics_by_brute_force, texts)
    )


def test_applies_only_fixed_rules_without_labels(spark):
    passage = " ".join(f"p{i}" for i in range(15))

    def make_repetitive_text(num_filler_words):
        return " ".join([passage, *(f"w{i}" for i in range(num_filler_words)), passage])

    df = documents(
        spark,
        make_edge_case_rows(
            [
                random_text(1, 20),
                random_text(1, 19),
                make_repetitive_text(70),
                make_repetitive_text(69),
            ]
        ),
    )
    result_df = apply_quality_rules(
        df, fit_quality_rules(df, documents(spark, [], LABEL_SCHEMA))
    )
    assert result_df.count() == df.count()
    assert to_multiset(result_df.filter("kept"), "doc_id", "n_words") == {
        (0, 20): 2,
        (2, 100): 1,
        (1, 30): 1,
        (None, 30): 1,
    }


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 0), (1, 1), (None, 1), (2, None), (3, 7), (999, 0)]]
)
def test_edge_case_rows_and_labels_produce_valid_probabilities(spark, labels):
    df = documents(spark, make_edge_case_rows([random_text(1, 50), random_text(2, 50)]))
    scored_rows = score_quality(
        df, fit_quality_classifier(df, documents(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert len(scored_rows) == df.count()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if not row.text} == {0}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "x" * doc_id) for doc_id in range(200)] * 2)
    labels_df = documents(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )

    def sample_lengths(df):
        features, quality = sample_training_set(
            df, labels_df, lambda texts: np.array([[len(text)] for text in texts]), 30
        )
        assert (features[:, 0] % 2 == quality).all()
        return features[:, 0].tolist()

    assert len(set(lengths := sample_lengths(docs_df))) == 30
    assert sample_lengths(docs_df.repartition(5)) == lengths


def test_words_with_identical_contexts_have_identical_vectors(spark):
    vectors = fit_word_vectors(
        documents(
            spark, enumerate(["the cat sleeps", "the dog sleeps", "we sing loudly"])
        )
    )
    cat, dog, sing = pool(vectors, [b"cat", b"dog", b"sing"])
    assert np.array_equal(cat, dog)
    assert np.linalg.norm(cat - sing) > 0.5


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    vectors = np.random.default_rng(0).random((40_000, 64), np.float32)
    texts = to_utf8([random_text(1, 100), "", "one"])
    expected = pool(vectors, texts)
    monkeypatch.setattr(quality_classifier, "_WORDS_AT_ONCE", 7)
    assert pool(vectors, texts) == pytest.approx(expected, abs=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    assert (
        np.mean(
            (
                fit_network(features[:1000], labels[:1000]).probabilities(
                    features[1000:]
                )
                > 0.5
            )
            == labels[1000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(len(logits)) < sigmoid(logits)) * 1.0
    ) == pytest.approx(3, rel=0.1)
