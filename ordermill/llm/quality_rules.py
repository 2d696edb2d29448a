"""Document filtering on text statistics: two fixed rules, then boosted trees with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ordermill.llm.boosting import BoostingParams, Forest, fit_forest, sigmoid
from ordermill.llm.tasks import Columns, annotate
from ordermill.llm.training import MAX_TRAINING_ROWS, sample_training_set
from ordermill.llm.words import (
    NOT_SPACE,
    Words,
    byte_set,
    span_mask,
    byte_mask,
    splitmix64,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (numerator, denominator, monotonic constraint): 1 is non-decreasing, -1 non-increasing, 0 none.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", 0),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
)

_NON_NEWLINE_BYTES = byte_set(rb"[^\n]")
_COUNTED_BYTES = {
    "n_symbols": byte_set(rb"[#*$%&|<>]"),
    "n_capitals": byte_set(rb"[A-Z]"),
    "n_digits": byte_set(rb"[0-9]"),
    "n_exclamations": byte_set(rb"[!?]"),
    "n_stops": byte_set(rb"[.,;:]"),
    "n_continuation_bytes": byte_set(rb"[\x80-\xBF]"),
}


def _find_equal_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link equal hashes within each text. A group of n equal hashes gives n - 1 pairs."""
    keys = hashes + splitmix64(text_indices)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def count_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the quality rules. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any n-gram that occurs more than once.
    """
    words = Words(texts, NOT_SPACE)
    lines = Words(texts, _NON_NEWLINE_BYTES)
    counts = {
        name: np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(words.data, byte_class)), words.text_starts
            )
        )
        for name, byte_class in _COUNTED_BYTES.items()
    }

    def count_duplicates(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices[_find_equal_hash_pairs(hashes, text_indices)[0]],
            minlength=len(texts),
        )

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    ngram_starts, ngram_hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        np.concatenate(_find_equal_hash_pairs(ngram_hashes, words.owners[ngram_starts]))
    ]
    is_doubled = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    word_lengths = words.ends - words.starts
    return counts | {
        "n_words": words.counts,
        "word_chars": words.totals(word_lengths) - counts["n_continuation_bytes"],
        "n_lines": lines.totals(has_word),
        "n_dup_lines": count_duplicates(lines.hashes[has_word], lines.owners[has_word]),
        "n_repeat_words": words.totals(
            span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
        ),
        "n_doubled_words": np.bincount(
            words.owners[1:][is_doubled], minlength=len(texts)
        ),
        "n_distinct_words": words.counts - count_duplicates(words.hashes, words.owners),
        "n_short_words": words.totals(word_lengths <= 3),
    }


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / np.maximum(counts[denom] if denom else 1, 1)
            for name, denom, _ in FEATURES
        ]
    )


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(depth=3),
) -> Forest:
    """Fit the boosted trees on at most ``max_rows`` documents that have a ``quality`` in ``labels``."""
    features, targets = sample_training_set(
        documents,
        labels,
        lambda texts: _build_features(count_statistics(texts)),
        max_rows,
    )
    return fit_forest(
        features, targets, [constraint for _, _, constraint in FEATURES], params
    )


def apply_quality_rules(
    documents: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``kept`` and the predicted probability ``rule_score``.

    The fixed rules reject texts that are too short (including null or empty ones) or too repetitive.
    The rest are kept if they score at least ``min_score``. A model trained without labels scores every text 0.5.
    """

    def evaluate_rules(texts: list[bytes]) -> Columns:
        counts = count_statistics(texts)
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        scores = sigmoid(forest.logits(_build_features(counts)))
        return (
            *(counts[name] for name in REPORTED_COUNTS),
            base_failed,
            ~base_failed & (scores >= min_score),
            scores,
        )

    counts_schema = ", ".join(f"{name} bigint" for name in REPORTED_COUNTS)
    return annotate(
        documents,
        "text",
        f"{counts_schema}, base_failed boolean, kept boolean, rule_score double",
        evaluate_rules,
    )
