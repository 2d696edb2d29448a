"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and exact verification of candidate pairs.

A text is represented as a sequence of word shingles, each labelled with its occurrence index. A sketch
consists of the few smallest shingles under a random permutation, listed in text order. Two texts
share a sketch only if both contain those shingles in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.words import Words, splitmix64, counts_to_offsets, window_hashes

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
EPSILON = 1e-9

_VALUES_PER_BATCH = 1 << 20
_STRIDE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their labelled shingles is at least ``threshold``
    and the edit distance between their shingle sequences is at most ``1 - threshold`` times the union size.
    Reordered texts fail the second check. With the defaults, a pair exactly at the threshold shares one of the
    ``sketches`` with a probability of about 1 - (1 - 0.8 ** 4) ** 20, or 99.997%.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 20
    shingles_per_sketch: int = 4


def shingle_sequences(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return each text's shingle hashes. A text under ``size`` words has one shingle, or none if it has no words."""
    words = Words.normalised(texts)
    shingles = window_hashes(words.hashes, size)
    offsets = words.offsets.tolist()
    return [
        (
            shingles[start : end - size + 1]
            if end - start >= size
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make shingles unique by rehashing each repeat with its occurrence index."""
    if np.diff(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles))
    is_first = np.append(True, np.diff(shingles[order]) != 0)
    occurrence_index = np.empty(len(shingles), np.uint64)
    occurrence_index[order] = positions - np.maximum.accumulate(positions * is_first)
    return np.where(
        occurrence_index == 0, shingles, splitmix64(shingles + occurrence_index)
    )


def sketch_texts(
    texts: Sequence[bytes], similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return each text's sketch hashes, or an empty array for a text without words."""
    permutations = splitmix64(np.arange(similarity.sketches)) | np.uint64(1)
    position_weights = splitmix64(
        similarity.sketches + np.arange(similarity.shingles_per_sketch)
    ) | np.uint64(1)

    def compute_sketches(shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.zeros(0, np.int64)
        size = min(len(shingles), similarity.shingles_per_sketch)
        batch_size = max(1, _VALUES_PER_BATCH // len(shingles))
        min_indices = [
            np.sort(
                np.argpartition(
                    permutations[start : start + batch_size, None] * shingles, size - 1
                )[:, :size]
            )
            for start in range(0, similarity.sketches, batch_size)
        ]
        return (
            shingles[np.concatenate(min_indices)] @ position_weights[:size]
            + permutations
        ).view(np.int64)

    return [
        compute_sketches(label_occurrences(sequence))
        for sequence in shingle_sequences(texts, similarity.shingle_words)
    ]


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Uses Ukkonen's banded alignment. For each cost, it tracks the furthest point on each diagonal,
    within the band of diagonals from which the end is still reachable.
    """
    min_length = min(len(left), len(right))
    end_diagonal = len(right) - len(left)
    if abs(end_diagonal) > max_edits:
        return False
    if (
        np.count_nonzero(left[:min_length] != right[:min_length]) + abs(end_diagonal)
        <= max_edits
    ):
        return True
    left_windows, right_windows = (
        sliding_window_view(np.pad(side, (0, _STRIDE)), _STRIDE)
        for side in (left, right)
    )
    furthest = np.full(2 * max_edits + 3, -2 * max_edits - 2)
    offset = max_edits + 1
    furthest[offset] = -1
    for cost in range(max_edits + 1):
        remaining_edits = max_edits - cost
        diagonals = np.arange(
            max(-cost, -len(left), end_diagonal - remaining_edits),
            min(cost, len(right), end_diagonal + remaining_edits) + 1,
        )
        indices = offset + diagonals
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(
            np.maximum(
                np.maximum(furthest[indices], furthest[indices + 1]) + 1,
                furthest[indices - 1],
            ),
            ends,
        )
        active = np.flatnonzero(
            (rows < ends)
            & (left_windows[rows, 0] == right_windows[rows + diagonals, 0])
        )
        while len(active):
            mismatches = (
                left_windows[rows[active]]
                != right_windows[rows[active] + diagonals[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
            active = active[~has_mismatch & (rows[active] < ends[active])]
        furthest[indices] = np.minimum(rows, ends)
        if furthest[offset + end_diagonal] == len(left):
            return True
    return False


def _count_shared_shingles(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Count the labelled shingles shared by each pair of sequences, skipping those unique to one sequence."""
    shingles = np.concatenate([label_occurrences(sequence) for sequence in sequences])
    order = np.argsort(shingles)
    counts = np.unique(shingles, return_counts=True)[1]
    sequence_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))[
        order
    ][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = counts_to_offsets(counts)
    batch_size = max(1, _VALUES_PER_BATCH // len(sequences))
    overlaps = np.zeros((len(sequences),) * 2)
    for start in range(0, len(counts), batch_size):
        batch_counts = counts[start : start + batch_size]
        incidence = np.zeros((len(batch_counts), len(sequences)), np.float32)
        incidence[
            np.repeat(np.arange(len(batch_counts)), batch_counts),
            sequence_ids[offsets[start] : offsets[start + len(batch_counts)]],
        ] = 1
        overlaps += incidence.T @ incidence
    return overlaps


def find_spanning_edges(
    texts: Sequence[bytes],
    components: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between ``components`` that connect all near duplicates on different ``sides``.

    Each text's most similar candidates are aligned first, and pairs that are already connected are skipped.
    """
    sequences = shingle_sequences(texts, similarity.shingle_words)
    sizes = np.array(list(map(len, sequences)))
    overlaps = _count_shared_shingles(sequences)
    unions = sizes[:, None] + sizes - overlaps
    jaccard = overlaps / np.maximum(unions, 1)
    is_candidate = np.triu(
        (jaccard >= similarity.threshold - EPSILON) & (sides[:, None] != sides), 1
    )
    labels = components.copy()
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i] & (labels != labels[i]))
        for j in candidates[np.argsort(-jaccard[i, candidates])]:
            max_edits = int((1 - similarity.threshold + EPSILON) * unions[i, j])
            if labels[i] != labels[j] and is_within_edit_distance(
                sequences[i], sequences[j], max_edits
            ):
                yield int(labels[i]), int(labels[j])
                labels[labels == labels[j]] = labels[i]
