"""Sequence packing for training examples under multiple capacity constraints.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).
An example's demand vector is (tokens, one segment, loss tokens). The current sequence is filled greedily
with the example that fits and whose demand best aligns with the remaining capacity.

Each task packs its own partition using a bounded pool, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import (
    Columns,
    iter_chunk_slices,
    map_partitions,
    to_utf8_bytes,
)
from ordermill.llm.tokenizing import (
    CHUNK_BYTES,
    END_ID,
    TOKEN_ID_DTYPE,
    Encoder,
    shared_encoder,
)
from ordermill.llm.words import counts_to_offsets

POOL_PIECES = 2048
# Sequences with more than this fraction of unused tokens are carried over and repacked with the next pool.
PADDING_TOLERANCE = 0.002

_SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, n_loss_tokens bigint, input_ids binary, loss_mask binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes
    loss_tokens: int


def _fill_bins(
    demands: np.ndarray, capacity: np.ndarray, by_direction: bool
) -> list[list[int]]:
    relative_demands = demands / capacity
    is_pending = np.ones(len(demands), np.bool_)
    bins = []
    while is_pending.any():
        weights = (is_pending @ relative_demands) ** 2
        weighted = relative_demands * (weights / capacity)
        if by_direction:
            weighted /= np.sqrt(relative_demands**2 @ weights + 1e-30)[:, None]
        remaining_capacity = capacity.copy()
        candidates = np.flatnonzero(is_pending)
        bin_items = []
        while len(candidates):
            best = candidates[
                (weighted.take(candidates, axis=0) @ remaining_capacity).argmax()
            ]
            bin_items.append(int(best))
            is_pending[best] = False
            remaining_capacity -= demands[best]
            for required, available in zip(demands.T, remaining_capacity, strict=True):
                candidates = candidates[required[candidates] <= available]
            candidates = candidates[candidates != best]
        bins.append(bin_items)
    return bins


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack the rows of ``demands``, each of which must fit ``capacity``, into bins. Ties go to the earlier row.

    Dimensions are weighted by total pending demand, so the bottleneck dominates. The plain dot product
    picks large items first. When several limits are tight, the leftover small items can hit the segment
    limit, so cosine similarity is also tried and the packing with fewer bins is returned.
    """
    if (demands > capacity).any():
        raise ValueError("An item exceeds the capacity")
    dot_product_bins = _fill_bins(demands, capacity, by_direction=False)
    if len(dot_product_bins) <= np.ceil(1.01 * (demands.sum(axis=0) / capacity).max()):
        return dot_product_bins
    return min(
        dot_product_bins, _fill_bins(demands, capacity, by_direction=True), key=len
    )


def _split_example(
    doc_id: int | None, ids: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into the longest pieces the limits allow, or yield it whole if it fits."""
    start = 0
    while start < len(ids):
        mask = loss_mask[start : start + limits.tokens]
        if np.count_nonzero(mask) > limits.loss_tokens:
            mask = mask[: np.flatnonzero(mask)[limits.loss_tokens]]
        piece_ids = ids[start : start + len(mask)]
        yield _Piece(
            doc_id,
            start,
            len(ids),
            piece_ids.tobytes(),
            mask.tobytes(),
            np.count_nonzero(mask),
        )
        start += len(mask)


def _pieces(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> Iterator[_Piece]:
    """Tokenize a batch of examples into pieces. The end token inherits the last turn's ``trained`` flag."""
    turns = batch["turns"].flatten()
    turn_offsets = counts_to_offsets(pc.list_value_length(batch["turns"]).to_numpy())
    texts = turns.field("text")
    trained = turns.field("trained").to_numpy(zero_copy_only=False)
    for chunk in iter_chunk_slices(
        np.diff(counts_to_offsets(pc.binary_length(texts).to_numpy())[turn_offsets]),
        CHUNK_BYTES,
    ):
        chunk_offsets = turn_offsets[chunk.start : chunk.stop + 1]
        ids, token_offsets = encoder.encode(
            texts[chunk_offsets[0] : chunk_offsets[-1]].to_pylist()
        )
        ends = token_offsets[chunk_offsets[1:] - chunk_offsets[0]]
        loss_mask = np.insert(
            np.repeat(
                trained[chunk_offsets[0] : chunk_offsets[-1]], np.diff(token_offsets)
            ),
            ends,
            trained[chunk_offsets[1:] - 1],
        )
        ids = np.insert(ids, ends, end_id)
        boundaries = [0, *(ends + np.arange(1, len(ends) + 1)).tolist()]
        for doc_id, start, end in zip(
            batch["doc_id"][chunk].to_pylist(), boundaries, boundaries[1:], strict=False
        ):
            yield from _split_example(
                doc_id, ids[start:end], loss_mask[start:end], limits
            )


def _pack_sequences(
    pieces: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[list[list[_Piece]]]:
    """Yield each pool's packed sequences. The most underfilled are carried over, filling up to half the next pool."""

    def count_tokens(sequence: list[_Piece]) -> int:
        return sum(len(piece.loss_mask) for piece in sequence)

    def pack_pool(pool: list[_Piece]) -> list[list[_Piece]]:
        demands = np.array(
            [(len(piece.loss_mask), 1, piece.loss_tokens) for piece in pool]
        )
        bins = pack_vectors(demands, np.array(astuple(limits)))
        return sorted(
            ([pool[item] for item in items] for items in bins),
            key=count_tokens,
            reverse=True,
        )

    pool: list[_Piece] = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= POOL_PIECES:
            sequences, pool = pack_pool(pool), []
            min_tokens = (1 - PADDING_TOLERANCE) * limits.tokens
            while (
                count_tokens(sequences[-1]) < min_tokens
                and len(pool) + len(sequences[-1]) <= POOL_PIECES // 2
            ):
                pool += sequences.pop()
            yield sequences
    if pool:
        yield pack_pool(pool)


def _build_sequence_row(
    sequence_id: int, sequence: list[_Piece], limits: SequenceLimits, pad_id: int
) -> tuple:
    piece_metadata, length = [], 0
    for piece in sequence:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.loss_mask), piece.doc_tokens, length)
        )
        length += len(piece.loss_mask)
    padding = 0 if length.bit_count() == 1 else limits.tokens - length
    ids = b"".join(
        [
            *(piece.ids for piece in sequence),
            pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") * padding,
        ]
    )
    loss_mask = b"".join([*(piece.loss_mask for piece in sequence), bytes(padding)])
    return (
        sequence_id,
        length,
        sum(piece.loss_tokens for piece in sequence),
        ids,
        loss_mask,
        piece_metadata,
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack examples with a ``doc_id`` and ``turns``, an array of (text, trained), into one row per sequence.

    Turns are encoded with the tokenizer JSON at ``tokenizer_path`` and followed by ``end_id``. Tokens of trained
    turns, such as an assistant's, count towards the loss. An example is split only if it exceeds a limit.
    Null turns or texts are treated as empty, a null ``trained`` as false, and duplicate rows are all packed.

    ``input_ids`` holds little-endian 32-bit integers and ``loss_mask`` one byte per token. Both are
    padded to the token limit, unless ``n_tokens`` is a power of two. ``pieces`` maps each example's token
    range to its ``offset`` in the sequence. ``sequence_id`` values are unique but not consecutive.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = n_sequences = 0

        def iter_pieces() -> Iterator[_Piece]:
            nonlocal partition_id
            for batch in batches:
                partition_id = batch["part"][0].as_py()
                yield from _pieces(
                    batch, shared_encoder(tokenizer_json), limits, end_id
                )

        for sequences in _pack_sequences(iter_pieces(), limits):
            numbered = enumerate(sequences, (partition_id << 32) + n_sequences)
            yield list(
                zip(
                    *(
                        _build_sequence_row(sequence_id, sequence, limits, pad_id)
                        for sequence_id, sequence in numbered
                    ),
                    strict=True,
                )
            )
            n_sequences += len(sequences)

    def build_turn(text: Column, trained: Column) -> Column:
        return F.struct(
            to_utf8_bytes(text).alias("text"),
            F.coalesce(trained, F.lit(False)).alias("trained"),
        )

    input_turns = F.transform(
        "turns", lambda turn: build_turn(turn["text"], turn["trained"])
    )
    turns = F.when(F.size("turns") > 0, input_turns).otherwise(
        F.array(build_turn(F.lit(""), F.lit(False)))
    )
    # explode() stops Spark from evaluating spark_partition_id() at planning time, which gives 0 for all local rows.
    rows = examples.select(
        F.col("doc_id").cast("long"), F.explode(F.array(turns)).alias("turns")
    )
    return map_partitions(
        rows.withColumn("part", F.spark_partition_id()),
        _SEQUENCE_SCHEMA,
        pack_partition,
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack plain documents with :func:`pack_examples`, counting every token of ``text`` towards the loss."""
    turns = F.array(F.struct("text", F.lit(True).alias("trained")))
    return pack_examples(
        documents.select("doc_id", turns.alias("turns")), tokenizer_path, limits
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the CRC-32 of that piece's slice of ``input_ids``."""

    def with_checksum(piece: Column) -> Column:
        start, length = (
            (piece[name] * TOKEN_ID_DTYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("input_ids", start + 1, length))
        )

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
