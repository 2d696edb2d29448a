"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from ordermill.llm.words import (
    to_binary_array,
    byte_set,
    byte_mask,
    counts_to_offsets,
    hash_spans,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
END_ID = 2
# Larger chunks deduplicate more words, but encoding a chunk takes about 30 times its size in memory.
CHUNK_BYTES = 512 * 1024
# Word cache budget per Python process, excluding 16 MB of hash table slots.
CACHE_BYTES = 64 * 1024 * 1024

_CACHE_SLOTS = 2**22
# Per-call overhead exceeds the cost of encoding a word, so words are batched, joined by a custom separator token.
_PIECES_PER_TEXT = 32
_SEPARATOR = "\x1f\x00"
_PRINTABLE, _LETTER, _STOP = (
    byte_set(rb"[!-~]"),
    byte_set(rb"[A-Za-z]"),
    byte_set(rb'[.,;:!?"#$%&()*\n]'),
)
_PROBE_TEXT = "".join(
    map(
        "".join,
        itertools.product(
            ["the", "É", "7", " ", "\n", ".", "#", "'s", "\u00a0"], repeat=4
        ),
    )
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def _get_data_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of an unsliced ``large_binary`` array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class _ByteStringPool:
    """Byte strings stored in one append-only buffer. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._edges = bytearray(16)

    def __len__(self) -> int:
        return len(self._edges) // 8 - 1

    @property
    def size(self) -> int:
        return len(self._data) + len(self._edges)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._edges += (offsets[1:] * data.itemsize + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, np.frombuffer(self._edges, np.int64)).take(
            indices
        )


class Encoder:
    """A caching encoder whose output matches the tokenizer's. Special token strings are treated as ordinary text.

    Most tokenizers never merge a word with the space or punctuation that follows it, so texts are split
    at those boundaries and each piece's ids are cached. If splitting changes the ids of a probe text,
    texts are encoded whole instead.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._dividing = self._load(AddedToken(_SEPARATOR, normalized=False))
        self._forget()
        (expected,) = self._dividing.encode_batch_fast(
            [_PROBE_TEXT], add_special_tokens=False
        )
        self.cuts_texts = (
            self._encode([_PROBE_TEXT.encode()], cut=True)[0].tolist() == expected.ids
        )

    def _load(self, *added_tokens: AddedToken) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_tokens(list(added_tokens))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @functools.cached_property
    def _plain(self) -> Tokenizer:
        """Fallback tokenizer for the rare piece that contains the separator itself."""
        return self._load()

    def _forget(self) -> None:
        self._slots, self._pieces, self._ids = (
            np.zeros(_CACHE_SLOTS, np.int32),
            _ByteStringPool(),
            _ByteStringPool(),
        )

    def _ask(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each piece independently and return the concatenated ids and their offsets."""
        separator_id = self._dividing.token_to_id(_SEPARATOR)
        raw_ids = []
        for start in range(0, len(pieces), _PIECES_PER_TEXT):
            batch = pieces[start : start + _PIECES_PER_TEXT]
            joined = _SEPARATOR.join(batch)
            is_safe_to_join = joined.count(_SEPARATOR) < len(batch)
            tokenizer, texts = (
                (self._dividing, [joined]) if is_safe_to_join else (self._plain, batch)
            )
            for encoding in tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                raw_ids += [*encoding.ids, separator_id]
        ids = np.array(raw_ids, TOKEN_ID_DTYPE)
        ends = np.flatnonzero(ids == separator_id)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the ids of distinct pieces, tokenizing cache misses. Bytes are compared to detect hash collisions."""
        if self._pieces.size + self._ids.size > CACHE_BYTES:
            self._forget()
        data, offsets = _get_data_and_offsets(pieces)
        slots = (
            hash_spans(data.tobytes(), offsets[:-1], offsets[1:]).view(np.int64)
            & _CACHE_SLOTS - 1
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(entries), pieces).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            uncached = pieces.take(misses)
            self._ids.extend(
                *self._ask(
                    uncached.cast(pa.large_string())
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
            )
            entries[misses] = self._slots[slots[misses]] = len(
                self._pieces
            ) + np.arange(len(misses))
            self._pieces.extend(*_get_data_and_offsets(uncached))
        return self._ids.take(entries)

    def _encode(
        self, texts: Sequence[bytes], cut: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_starts = counts_to_offsets([len(text) for text in texts])
        if not data:
            return np.zeros(0, TOKEN_ID_DTYPE), text_starts
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        if cut:
            values = np.frombuffer(data, np.uint8)
            is_printable = byte_mask(data, _PRINTABLE)
            is_letter = byte_mask(data, _LETTER)
            is_space = values == ord(" ")
            is_boundary[1:-1] = (
                is_letter[:-1] & byte_mask(data, _STOP)[1:]
                | is_printable[:-1] & is_space[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & is_printable[1:]
            is_boundary[2:-1] |= (
                is_printable[:-2] & (values[1:-1] == ord("\n")) & is_letter[2:]
            )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = _get_data_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_starts)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        return self._encode(texts, self.cuts_texts)


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
