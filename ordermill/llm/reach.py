"""A guaranteed size bound on a text's near-duplicates in other components, computed without pairwise comparison.

Shingles that are exclusive to a component cannot overlap with any text outside it. Each chunk of texts
provisionally claims such shingles for its components, and emits every distinct shingle once, in a packed
array per shard. The shards then invalidate claims that conflict with another chunk. This limits skew:
however common a shingle is, its shard receives it only once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.order_minhash import (
    EPSILON,
    SimilarityConfig,
    label_occurrences,
    shingle_sequences,
)
from ordermill.llm.tasks import Columns, map_partitions, iter_text_chunks
from ordermill.operators.joins import get_shuffle_partitions
from ordermill.sources.scratch import Workspace, materialize

# Approximate amount of text whose shingles are compared in memory at once.
SHARD_TEXT_BYTES = 12 * 1024 * 1024

_NO_OWNER = -1
_CLAIMS_SCHEMA = "node bigint, claimant bigint, size bigint, claimed bigint, shard bigint, holders binary"


def _find_exclusive_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, the inverse indices, and each shingle's exclusive owner or ``_NO_OWNER``."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    exclusive_owners = np.empty(len(distinct), np.int64)
    exclusive_owners[inverse] = owners
    exclusive_owners[inverse[owners != exclusive_owners[inverse]]] = _NO_OWNER
    return distinct, inverse, exclusive_owners


def _build_claims(
    nodes: np.ndarray,
    components: np.ndarray,
    sequences: Sequence[np.ndarray],
    n_shards: int,
) -> Iterator[Columns]:
    """Yield a chunk's ``_CLAIMS_SCHEMA`` rows: first one per text, then one per non-empty shard.

    One node claims on behalf of all its component's texts in the chunk, and an invalidated claim is
    deducted from each of them. It therefore claims only shingles that occur in at least half of those
    texts. The count is exact when the component has a single text in the chunk.
    """
    components, first_indices, component_indices, component_sizes = np.unique(
        components, return_index=True, return_inverse=True, return_counts=True
    )
    sizes = np.array(list(map(len, sequences)))
    claimants = nodes[first_indices]
    text_indices = np.repeat(np.arange(len(nodes)), sizes)
    shingles, inverse, owners = _find_exclusive_owners(
        np.concatenate(sequences), component_indices[text_indices]
    )
    is_claimed = (owners != _NO_OWNER) & (
        2 * np.bincount(inverse) >= component_sizes[owners]
    )
    claim_counts = np.bincount(text_indices[is_claimed[inverse]], minlength=len(nodes))
    yield nodes, claimants[component_indices], sizes, claim_counts, *[
        [None] * len(nodes)
    ] * 2

    owner_components = np.where(owners != _NO_OWNER, components[owners], _NO_OWNER)
    ownership = np.column_stack(
        [
            shingles.view(np.int64),
            owner_components,
            np.where(is_claimed, claimants[owners], _NO_OWNER),
        ]
    )
    shard_ids, shard_starts = np.unique(
        (shingles >> 32) * n_shards >> 32, return_index=True
    )
    packed = [part.tobytes() for part in np.split(ownership, shard_starts[1:])]
    yield *[[None] * len(packed)] * 4, shard_ids.astype(np.int64), packed


def _count_shared_claims(shard: pa.Table) -> pa.Table:
    """Count, per claimant, the claimed shingles in this shard that also occur in another component."""
    shingles, components, claimants = (
        np.frombuffer(b"".join(shard["holders"].to_pylist()), np.int64).reshape(-1, 3).T
    )
    _, inverse, owners = _find_exclusive_owners(shingles, components)
    claimant_ids, conflict_counts = np.unique(
        claimants[(owners[inverse] == _NO_OWNER) & (claimants != _NO_OWNER)],
        return_counts=True,
    )
    return pa.table({"claimant": claimant_ids, "lost": conflict_counts})


def compute_overlap_bounds(
    contents: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, size, reach) for each (node, component) in ``members``.

    Each member's text must be in ``contents`` and contain at least one word. ``size`` is its shingle count,
    and ``reach`` is an upper bound on the size of any near-duplicate among the members of other components.
    """
    text_bytes = contents.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(get_shuffle_partitions(contents), text_bytes // SHARD_TEXT_BYTES)

    def emit_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(
                batch["text"], SHARD_TEXT_BYTES // 2
            ):
                sequences = [
                    label_occurrences(shingles)
                    for shingles in shingle_sequences(texts, similarity.shingle_words)
                ]
                yield from _build_claims(
                    *(
                        batch[name][row_slice].to_numpy()
                        for name in ("node", "component")
                    ),
                    sequences,
                    n_shards,
                )

    member_texts = contents.join(members.select("node", "component").distinct(), "node")
    n_exclusive = F.greatest(F.col("claimed") - F.coalesce("lost", F.lit(0)), F.lit(0))
    threshold = similarity.threshold - EPSILON
    size_bound = (F.col("size") - n_exclusive) * (1 + threshold) / threshold - F.col(
        "size"
    )
    with Workspace() as workspace:
        claims = materialize(map_partitions(member_texts, _CLAIMS_SCHEMA, emit_claims))
        by_shard = claims.select("shard", "holders").dropna().groupBy("shard")
        conflicts = by_shard.applyInArrow(
            _count_shared_claims, "claimant bigint, lost bigint"
        )
        conflict_totals = conflicts.groupBy("claimant").agg(F.sum("lost").alias("lost"))
        node_stats = (
            claims.drop("shard", "holders")
            .dropna()
            .join(conflict_totals, "claimant", "left")
        )
        return workspace.keep(
            node_stats.select("node", "size", size_bound.alias("reach"))
        )
