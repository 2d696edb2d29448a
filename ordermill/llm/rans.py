"""Token id compression with a static range asymmetric numeral system, or rANS (Duda, 2013; Giesen, 2014).

A stream is split into blocks that share one frequency table but no coder state. Within a block, ids
are assigned round-robin to ``LANES`` coders that interleave their output. All numbers are little-endian:

==========  =====================================================================================
header      magic, id count, distinct id count, bits of precision, ids per block
table       the distinct ids, then their frequencies, which sum to 2 ** precision (32 bits each)
directory   one checkpoint per block: end offset in words, CRC-32 of its ids, lane states
checksum    the CRC-32 of all the above
words       the 32-bit words of all blocks
==========  =====================================================================================

Each block can be decoded and verified independently. This implementation is vectorized across blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RNS1"
LANES = 32
BLOCK_IDS = 1024 * LANES

_HEADER = struct.Struct("<4sQIII")
_WORD = np.dtype("<u4")
_CHECKPOINT = np.dtype([("end", "<u8"), ("crc32", "<u4"), ("states", "<u8", LANES)])
# Renormalization keeps each state within [2 ** 31, 2 ** 63) by writing or reading one word.
_LOWEST = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class CorruptStreamError(ValueError):
    """Raised when a stream is not valid output of :func:`encode`."""


def _normalize_frequencies(counts: np.ndarray, precision: int) -> np.ndarray:
    """Scale the counts to sum to 2 ** precision, with a minimum frequency of 1."""
    frequencies = 1 + counts * ((1 << precision) - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += (1 << precision) - frequencies.sum()
    return frequencies


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Compress a non-empty array of ids into a stream. ``block_ids`` must be a multiple of ``LANES``."""
    ids = np.ascontiguousarray(ids, _WORD)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    precision = max(12, len(symbols).bit_length() + 4)
    frequency_by_id = np.zeros(len(counts), np.uint64)
    frequency_by_id[symbols] = _normalize_frequencies(counts[symbols], precision)
    cum_frequencies = np.cumsum(frequency_by_id) - frequency_by_id

    # Pad the last block with the most frequent id, which is the cheapest to encode.
    id_blocks = np.append(
        ids, np.full(-len(ids) % block_ids, counts.argmax(), _WORD)
    ).reshape(-1, block_ids // LANES, LANES)
    states = np.full((len(id_blocks), LANES), _LOWEST)
    words = np.empty(id_blocks.shape, _WORD)
    is_written = np.empty(id_blocks.shape, np.bool_)
    for step in reversed(range(id_blocks.shape[1])):
        step_ids = id_blocks[:, step].astype(np.intp)
        frequencies = frequency_by_id.take(step_ids)
        words[:, step] = states
        is_written[:, step] = needs_renorm = states >= frequencies << np.uint64(
            63 - precision
        )
        quotients, remainders = np.divmod(
            states >> needs_renorm * _WORD_BITS, frequencies
        )
        states = (
            (quotients << np.uint64(precision))
            + remainders
            + cum_frequencies.take(step_ids)
        )

    directory = np.empty(len(id_blocks), _CHECKPOINT)
    directory["end"], directory["states"] = (
        np.cumsum([np.count_nonzero(block) for block in is_written]),
        states,
    )
    directory["crc32"] = [
        zlib.crc32(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]
    table = np.concatenate([symbols, frequency_by_id[symbols].astype(np.intp)]).astype(
        _WORD
    )
    metadata = (
        _HEADER.pack(MAGIC, len(ids), len(symbols), precision, block_ids)
        + table.tobytes()
        + directory.tobytes()
    )
    return (
        metadata + struct.pack("<I", zlib.crc32(metadata)) + words[is_written].tobytes()
    )


def decode(stream: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """Decode the ids of all blocks or a slice of them. Raises :class:`CorruptStreamError` on a checksum mismatch."""
    try:
        magic, n_ids, n_symbols, precision, block_ids = _HEADER.unpack_from(stream)
        symbols, frequencies = np.frombuffer(
            stream, _WORD, 2 * n_symbols, _HEADER.size
        ).reshape(2, -1)
        directory = np.frombuffer(
            stream, _CHECKPOINT, -(-n_ids // block_ids), _HEADER.size + 8 * n_symbols
        )
        metadata_size = _HEADER.size + 8 * n_symbols + directory.nbytes
        # Index 0 is the checksum, so each block's words are at indices (previous end, end].
        words = np.frombuffer(stream, _WORD, offset=metadata_size)
        is_valid = magic == MAGIC and words[0] == zlib.crc32(stream[:metadata_size])
    except (struct.error, ValueError, ArithmeticError, IndexError) as error:
        raise CorruptStreamError(
            "The stream is cut off or its header is damaged"
        ) from error
    if not is_valid:
        raise CorruptStreamError("The header, table or directory is damaged")

    # Build the lookup tables: each of the 2 ** precision slots maps to one id.
    symbol_by_slot = np.repeat(symbols, frequencies)
    frequency_by_slot = np.repeat(frequencies, frequencies)
    cum_frequencies = np.cumsum(frequencies, dtype=_WORD) - frequencies
    rank_by_slot = np.arange(1 << precision, dtype=_WORD) - np.repeat(
        cum_frequencies, frequencies
    )

    block_indices = np.arange(len(directory))[blocks]
    states = directory["states"][block_indices]
    cursors = np.concatenate([[0], directory["end"].astype(np.intp)])[
        block_indices, None
    ]
    id_blocks = np.empty((len(block_indices), block_ids // LANES, LANES), _WORD)
    for step in range(id_blocks.shape[1]):
        slots = (states & np.uint64((1 << precision) - 1)).view(np.int64)
        id_blocks[:, step] = symbol_by_slot.take(slots)
        states = frequency_by_slot.take(slots) * (
            states >> np.uint64(precision)
        ) + rank_by_slot.take(slots)
        needs_renorm = states < _LOWEST
        cursors = cursors[:, -1:] + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(cursors, mode="clip"),
            states,
        )

    decoded = [
        block.ravel()[: n_ids - index * block_ids]
        for index, block in zip(block_indices, id_blocks, strict=True)
    ]
    for index, ids in zip(block_indices, decoded, strict=True):
        if zlib.crc32(ids) != directory["crc32"][index]:
            raise CorruptStreamError(f"Block {index} is damaged")
    return np.concatenate([np.zeros(0, _WORD), *decoded])
