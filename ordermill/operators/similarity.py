"""Similarity join that finds all pairs of texts within edit distance 2 without a cross join.

Two such texts become equal after at most two deletions from each. Joining on these deletion variants
gives no false negatives and few false positives, however many texts share a first name or surname.
Long texts have too many variants, so they are blocked on three segments instead, at least one of which
is unchanged by two edits. If a segment is so common that deletion variants are cheaper, those are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import (
    join_lookup,
    get_shuffle_partitions,
    repartition_for_compute,
)
from ordermill.sources.scratch import materialize

MAX_EDITS = 2
# Texts longer than this use segment blocking.
SHORT_TEXT_LENGTH = 30
# Approximate number of deletion variants a task holds in memory at a time, at 16 bytes each.
VARIANTS_PER_BATCH = 1_000_000


def _pack_deletion_variants(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Hash all deletion variants and return packed 64-bit ``keys`` and ``ids`` per hash ``bucket``.

    A name has about 150 variants. Shuffling packed arrays is many times faster than one row per variant.
    """

    def hash_variants(same_length_texts: list[str]) -> np.ndarray:
        codes = np.frombuffer(
            "".join(same_length_texts).encode("utf-32-le"), np.uint32
        ).reshape(len(same_length_texts), -1)
        # Zero padding leaves the polynomial hash unchanged, so deleting it yields variants with 0 or 1 deletions.
        codes = np.pad(codes + 1, [(0, 0), (0, MAX_EDITS)])
        padded_length = codes.shape[1]
        weights = np.cumprod(
            np.full(padded_length + MAX_EDITS, 0x9E3779B97F4A7C15, np.uint64)
        )
        unshifted, shifted_1, shifted_2 = (
            codes * weights[start : start + padded_length] for start in (2, 1, 0)
        )
        prefix_terms = unshifted.cumsum(1) - unshifted - shifted_1.cumsum(1)
        suffix_terms = (
            shifted_1.cumsum(1)
            - shifted_1
            + shifted_2.sum(1, keepdims=True)
            - shifted_2.cumsum(1)
        )
        first_deletion, second_deletion = np.triu_indices(padded_length, 1)
        return (
            prefix_terms[:, first_deletion] + suffix_terms[:, second_deletion]
        ).view(np.int64)

    def pack_by_bucket(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        bucket_ids = (keys.ravel() >> 32) % num_buckets
        sort_indices = np.argsort(bucket_ids)
        unique_buckets, offsets = np.unique(bucket_ids[sort_indices], return_index=True)
        columns = {
            "keys": keys.ravel()[sort_indices],
            "ids": ids[sort_indices // keys.shape[1]],
        }
        packed = {
            name: [part.tobytes() for part in np.split(values, offsets[1:])]
            for name, values in columns.items()
        }
        return pa.record_batch({"bucket": unique_buckets, **packed})

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch["text"])
            for length in lengths.unique().to_pylist():
                length_group = pa.table(batch.filter(pc.equal(lengths, length)))
                for chunk in length_group.to_batches(
                    1 + VARIANTS_PER_BATCH // math.comb(length + MAX_EDITS, MAX_EDITS)
                ):
                    yield pack_by_bucket(
                        chunk["id"].to_numpy(), hash_variants(chunk["text"].to_pylist())
                    )

    return texts.mapInArrow(generate_variants, "bucket bigint, keys binary, ids binary")


def _find_shared_variants(texts: DataFrame) -> DataFrame:
    """Return (id, key) for the few deletion variants shared by more than one text."""

    def filter_shared_keys(bucket: pa.Table) -> pa.Table:
        keys, ids = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("keys", "ids")
        )
        sort_indices = np.argsort(keys)
        keys, ids = keys[sort_indices], ids[sort_indices]
        shared_keys = keys[1:][(keys[1:] == keys[:-1]) & (ids[1:] != ids[:-1])]
        return pa.table({"id": ids, "key": keys}).filter(
            pc.is_in(keys, pa.array(shared_keys))
        )

    estimated_variants = (
        texts.agg(F.sum(F.pow(F.length("text") + MAX_EDITS, 2) / 2)).first()[0] or 0
    )
    num_buckets = max(
        4 * get_shuffle_partitions(texts),
        math.ceil(estimated_variants / VARIANTS_PER_BATCH),
    )
    variants = _pack_deletion_variants(
        repartition_for_compute(texts, "id"), num_buckets
    )
    return variants.groupBy("bucket").applyInArrow(
        filter_shared_keys, "id bigint, key bigint"
    )


def _build_segment_keys(texts: DataFrame) -> DataFrame:
    """Return (id, width, key) for each text's three segments, sized for its length and up to two characters less."""
    text, width = F.col("text"), F.col("width")
    widths = F.sequence(
        F.floor((F.length(text) - MAX_EDITS) / 3), F.floor(F.length(text) / 3)
    ).cast("array<int>")
    # If both outer segments are edited, the middle segment shifts by at most one character.
    starts = [
        ("head", F.lit(1)),
        ("tail", -width),
        *(("middle", width + 1 + shift) for shift in (-1, 0, 1)),
    ]
    keys = F.array_distinct(
        F.array(
            *(
                F.xxhash64(F.lit(segment), text.substr(start, width))
                for segment, start in starts
            )
        )
    )
    return texts.withColumn("width", F.explode(widths)).select(
        "id", width, F.explode(keys).alias("key")
    )


def _build_blocking_keys(texts: DataFrame) -> DataFrame:
    """Return (id, key) rows such that any two similar texts share a blocking key."""
    segments = materialize(
        _build_segment_keys(texts.filter(F.length("text") > SHORT_TEXT_LENGTH))
    )
    segments = join_lookup(segments, segments.groupBy("key").count(), ["key"])
    is_hot_key = F.col("count") > F.pow("width", 2)
    hot_key_texts = texts.join(segments.filter(is_hot_key), "id", "left_semi")
    short_texts = texts.filter(F.length("text") <= SHORT_TEXT_LENGTH + MAX_EDITS)
    return _find_shared_variants(short_texts.unionByName(hot_key_texts)).unionByName(
        segments.filter(~is_hot_key).select("id", "key")
    )


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return (left, right, distance), with left < right, for all pairs within ``MAX_EDITS`` edits.

    The input must be materialized and contain distinct ``text`` values, each with a unique ``id``.
    """
    texts = texts.select(F.col("id").cast("long"), "text")
    blocking_keys = materialize(_build_blocking_keys(texts))
    candidates = blocking_keys.toDF("left", "key").join(
        blocking_keys.toDF("right", "key"), "key"
    )
    pairs = materialize(
        candidates.filter(F.col("left") < F.col("right"))
        .select("left", "right")
        .distinct()
    )
    for side in ("left", "right"):
        pairs = join_lookup(pairs, texts.toDF(side, f"{side}_text"), [side])
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS).alias("distance")
    return pairs.select("left", "right", distance).filter(F.col("distance") >= 0)
