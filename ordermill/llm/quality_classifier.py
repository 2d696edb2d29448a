"""Document quality scoring with random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each term has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours across the corpus. Each word maps to two terms: its spelling, hashed into a fixed
number of buckets, and its shape (the classes of its first and last character), which gives rare words
a useful embedding too. Word vectors are pooled per document and fed to a small network that outputs a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.network import Network, fit_network
from ordermill.llm.tasks import (
    Columns,
    annotate,
    map_partitions,
    iter_text_chunks,
    to_utf8_bytes,
)
from ordermill.llm.training import MAX_TRAINING_ROWS, sample_training_set
from ordermill.llm.words import NOT_SPACE, Words, splitmix64

DIMENSIONS = 64
SPELLINGS = 2**15
# The non-zero entries of an index vector.
INDEX_SIGNS = (1, -1, 1, -1)

_KINDS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"""["'()\[\]-]""",
    rb"[\x00-\xFF]",
)
_KIND_OF = np.array(
    [
        [bool(re.match(pattern, bytes([value]))) for pattern in _KINDS].index(True)
        for value in range(256)
    ]
)
_TERMS = SPELLINGS + len(_KINDS) ** 2
_WORDS_AT_ONCE = 4096


def _term_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word's spelling and shape."""
    data = np.frombuffer(words.data, np.uint8)
    shapes = _KIND_OF[data[words.starts]] * len(_KINDS) + _KIND_OF[data[words.ends - 1]]
    return (words.hashes % np.uint64(SPELLINGS)).astype(np.intp), SPELLINGS + shapes


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Accumulate one partition's context vectors in a table whose size is independent of the input."""
    nonzero_dims = (
        (splitmix64(np.arange(len(INDEX_SIGNS) * _TERMS)) % np.uint64(DIMENSIONS))
        .astype(np.uint8)
        .reshape(-1, _TERMS)
    )
    sums = np.zeros(_TERMS * DIMENSIONS, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words = Words(texts, NOT_SPACE)
            bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
            for terms in _term_indices(words):
                bigrams = terms[bigram_starts], terms[bigram_starts + 1]
                for targets, neighbours in (bigrams, bigrams[::-1]):
                    flat_indices = (
                        targets[:, None] * DIMENSIONS + nonzero_dims.T[neighbours]
                    )
                    np.add.at(
                        sums, flat_indices.ravel(), np.tile(INDEX_SIGNS, len(targets))
                    )
    sums = sums.reshape(_TERMS, DIMENSIONS)
    nonzero_terms = np.flatnonzero(sums.any(axis=1))
    yield nonzero_terms, *np.ascontiguousarray(sums[nonzero_terms].T)


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Compute each term's L2-normalized context vector over all documents. The table is 8 MB at any corpus size."""
    dim_columns = [f"dimension_{dim}" for dim in range(DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ["term", *dim_columns])
    partial_sums = map_partitions(
        documents.select(to_utf8_bytes("text").alias("text")), schema, _context_sums
    )
    table = partial_sums.groupBy("term").sum(*dim_columns).toArrow()
    vectors = np.zeros((_TERMS, DIMENSIONS))
    vectors[table["term"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in table.columns[1:]]
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool(vectors: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Pool word vectors into one feature row per text.

    The features are the vectors' mean and standard deviation, the mean squared distance between
    adjacent words, and the log word count.
    """
    words = Words(texts, NOT_SPACE)
    spellings, shapes = _term_indices(words)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    sq_distances = np.zeros(len(texts))
    for text_index, (text_start, text_end) in enumerate(
        zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)
    ):
        for start in range(text_start, text_end, _WORDS_AT_ONCE):
            with_lookahead = slice(start, min(start + _WORDS_AT_ONCE + 1, text_end))
            embeddings = vectors.take(spellings[with_lookahead], axis=0) + vectors.take(
                shapes[with_lookahead], axis=0
            )
            deltas = embeddings[1:] - embeddings[:-1]
            chunk = embeddings[:_WORDS_AT_ONCE]
            sums[text_index] += np.einsum("wd->d", chunk)
            sum_squares[text_index] += np.einsum("wd,wd->d", chunk, chunk)
            sq_distances[text_index] += np.vdot(deltas, deltas)
    counts = np.maximum(words.counts, 1)[:, None]
    std = np.sqrt(np.maximum(sum_squares / counts - (sums / counts) ** 2, 0))
    return np.column_stack(
        [
            sums / counts,
            std,
            sq_distances / np.maximum(words.counts - 1, 1),
            np.log1p(words.counts),
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that scores the pooled features."""

    vectors: np.ndarray
    network: Network


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityClassifier:
    """Fit the word vectors on all documents, and the network on at most ``max_rows`` with a ``quality`` label."""
    vectors = fit_word_vectors(documents)
    return QualityClassifier(
        vectors,
        fit_network(
            *sample_training_set(documents, labels, partial(pool, vectors), max_rows)
        ),
    )


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the predicted probability that ``quality`` is 1.

    Texts with no words score 0. A classifier trained without labels scores all other texts 0.5.
    """

    def score_chunk(texts: list[bytes]) -> Columns:
        probabilities = classifier.network.probabilities(
            pool(classifier.vectors, texts)
        )
        return [
            np.where(
                [bool(text.strip()) for text in texts], probabilities.round(9), 0.0
            )
        ]

    return annotate(documents, "text", "score double", score_chunk)
