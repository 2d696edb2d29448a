"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 derived from its code point, so all scripts are
supported without a lookup table. A trigram binds its three letter vectors, each rotated by position.
Trigram vectors are bundled (summed) into a text vector, and text vectors into a language prototype.
The predicted language is the one whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    annotate,
    map_partitions,
    iter_text_chunks,
    to_utf8_bytes,
)
from ordermill.llm.words import splitmix64

UNDETERMINED = "und"
DIMENSIONS = 2048
# Bounds the prototypes sent to each task. A column with more distinct labels is not a language column.
MAX_LANGUAGES = 4096
# Unrelated vectors have a cosine similarity of about 1 / sqrt(DIMENSIONS), or 0.022.
MIN_SCORE = 0.05

_TRIGRAM_BATCH_SIZE = 128


class Trigrams:
    """Distinct character trigrams in a batch of texts. Each has a letter in the middle; non-letters map to a space.

    A trigram's weight within a text is 1 + floor(log2(count)), so repeated words do not
    dominate. Integer weights keep all sums exact, regardless of summation order.
    """

    def __init__(self, texts: Sequence[bytes]):
        lowered = [text.decode().lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowered)}  ".encode("utf-32-le"), np.int32
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
        self._alphabet = np.array(
            [ord(" "), *(cp for cp in unique_code_points if chr(cp).isalpha())]
        )
        alphabet_index = np.zeros(unique_code_points[-1] + 1, np.int64)
        alphabet_index[self._alphabet] = np.arange(size := len(self._alphabet))
        letter_ids = alphabet_index[code_points]

        text_ids = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
        codes = (
            (letter_ids[:-2] * size + letter_ids[1:-1]) * size + letter_ids[2:]
        ) * len(texts) + text_ids
        codes, counts = np.unique(codes[letter_ids[1:-1] > 0], return_counts=True)
        codes, self.owners = np.divmod(codes, len(texts))
        is_new = np.diff(codes, prepend=-1) > 0
        self._numbers = np.cumsum(is_new) - 1
        self._weights = np.frexp(counts)[1]
        self._letters = np.unravel_index(codes[is_new], (size,) * 3)

    def bundles(self, groups: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors per group, where text i belongs to group ``groups[i]``."""
        # A set bit encodes -1, so binding by multiplication reduces to XOR.
        letter_vectors = splitmix64(
            self._alphabet[:, None] * (dimensions // 64) + np.arange(dimensions // 64)
        )
        first, middle, last = (
            np.roll(letter_vectors, 2 - position, axis=1) for position in range(3)
        )
        num_groups = groups.max() + 1
        group_ids = groups[self.owners]
        negative_sums = np.zeros((num_groups, dimensions), np.float32)
        for start in range(0, len(self._letters[0]), _TRIGRAM_BATCH_SIZE):
            a, b, c = (
                letter_ids[start : start + _TRIGRAM_BATCH_SIZE]
                for letter_ids in self._letters
            )
            bits = np.unpackbits(
                (first[a] ^ middle[b] ^ last[c]).view(np.uint8), axis=1
            )
            batch = slice(*np.searchsorted(self._numbers, [start, start + len(a)]))
            flat_idx = group_ids[batch] * len(a) + self._numbers[batch] - start
            weights = np.bincount(
                flat_idx, self._weights[batch], num_groups * len(a)
            ).reshape(num_groups, -1)
            negative_sums += weights.astype(np.float32) @ bits.astype(np.float32)
        return (
            np.bincount(group_ids, self._weights, num_groups)[:, None]
            - 2.0 * negative_sums
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest language and its cosine similarity for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        trigrams = Trigrams(texts)
        scores = (
            _l2_normalize(
                trigrams.bundles(np.arange(len(texts)), self.prototypes.shape[1])
            )
            @ self.prototypes.T
        )
        scores = scores.round(9)
        has_letter = np.bincount(trigrams.owners, minlength=len(texts)) > 0
        nearest = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(has_letter, nearest, UNDETERMINED), scores.max(axis=1).clip(
            0, 1
        )


def fit_profiles(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from ``text``, ignoring documents with a null language or no letters.

    Each task pre-aggregates to one vector per language, regardless of its input size.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("The dimensions must be a multiple of 64, and at least 192")

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(dimensions, np.int64)
        )
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], 2 * CHUNK_BYTES):
                labels = batch["lang"][rows].dictionary_encode()
                bundles = Trigrams(texts).bundles(labels.indices.to_numpy(), dimensions)
                for language, bundle in zip(
                    labels.dictionary.to_pylist(), bundles, strict=True
                ):
                    sums[language] += bundle.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield [language] * dimensions, np.arange(dimensions), vector

    labelled = documents.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    )
    sums = map_partitions(
        labelled, "lang string, dimension bigint, value bigint", compute_partial_sums
    )
    sums = sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"]
    )
    profiles = dict(vectors.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        tuple(profiles),
        _l2_normalize(np.array(list(profiles.values()), float).reshape(-1, dimensions)),
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its cosine similarity clipped to [0, 1]. Ties are broken alphabetically.

    Texts with no letters get ``und`` and a score of 0, as do all texts if ``profiles`` has no languages.
    """
    return annotate(
        documents, "text", "lang_pred string, score double", profiles.predict
    )


def filter_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents with an undetermined language or a score below ``min_score`` and return the rest unchanged."""
    scored = identify_languages(
        documents.select(F.struct("*").alias("document"), "text"), profiles
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")
