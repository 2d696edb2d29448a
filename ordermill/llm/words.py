"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def byte_set(pattern: bytes) -> bytes:
    """Build a :func:`byte_mask` lookup table of the bytes that match a regex character class."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_set(rb"[^\x20\x09-\x0D]")
# Matches digits, letters and all non-ASCII bytes. Assumes lowercased text.
ALPHANUMERIC = byte_set(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_set`."""
    return np.frombuffer(data.translate(lookup_table), np.bool_)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += _ODD
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``counts[i]`` that begin at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the interleaved start and end offsets of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 text to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte chunks. Spans must be non-empty."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = counts_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = (
        uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]
    ) + remaining.view(np.uint64) * _ODD
    return np.add.reduceat(splitmix64(chunks), chunk_offsets[:-1])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``size`` hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for position in range(1, size):
        combined *= _ODD
        combined += hashes[position : position + num_windows]
    return splitmix64(combined)


class Words:
    """Maximal runs of ``word_bytes``, indexed across a batch of texts. ``word_bytes`` must exclude line feeds."""

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes):
        self.data = b"\n".join(texts)
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self._edges = find_run_boundaries(byte_mask(self.data, word_bytes))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def normalised(cls, texts: Sequence[bytes]) -> Words:
        """Tokenize texts, lowercasing A-Z and treating ASCII punctuation as a separator."""
        return cls([text.lower() for text in texts], ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of ``size`` words within a single text."""
        hashes = window_hashes(self.hashes, size)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[size - 1 :]
        )
        return start_indices, hashes[start_indices]

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return to_binary_array(
            self.data, self._edges if len(self) else np.zeros(1, np.int64)
        ).take(2 * indices)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])
