"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark word windows (n-grams) are broadcast. Each task hashes every window of its
documents, looks it up, and verifies each match word by word, so the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import (
    Columns,
    annotate,
    unique_column_name,
    to_utf8_bytes,
    sanitize_text,
)
from ordermill.llm.words import (
    Words,
    code_point_offsets,
    span_mask,
    concat_ranges,
    find_run_boundaries,
)
from ordermill.operators.joins import join_lookup
from ordermill.sources.scratch import Workspace, materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast, excluding the longest item. Once indexed, it can be up to 50 times larger.
BLOCK_BYTES = 8 * 1024 * 1024

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_SCAN_RESULT_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


def _windows_equal(
    left: Words, left_idx: np.ndarray, right: Words, right_idx: np.ndarray, size: int
) -> np.ndarray:
    """Return a pairwise equality mask for the windows starting at the given word indices."""
    equal = np.ones(len(left_idx), np.bool_)
    for i in range(size if len(left_idx) else 0):
        equal &= pc.equal(
            left.spellings(left_idx + i), right.spellings(right_idx + i)
        ).to_numpy(zero_copy_only=False)
    return equal


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct windows of one size, sorted by hash, each with its start word index and the items containing it."""

    size: int
    hashes: np.ndarray
    firsts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    # Prefilter on the low hash bits, which lets most windows skip the binary search.
    is_taken: np.ndarray

    @classmethod
    def of(
        cls, words: Words, size: int, starts: np.ndarray, hashes: np.ndarray
    ) -> _WindowIndex:
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        duplicates = 1 + np.flatnonzero(np.diff(hashes) == 0)
        duplicates = duplicates[
            _windows_equal(
                words, starts[duplicates], words, starts[duplicates - 1], size
            )
        ]
        offsets = np.delete(np.arange(len(starts) + 1), duplicates)
        prefilter = np.zeros(8 << len(offsets).bit_length(), np.bool_)
        prefilter[hashes.view(np.int64) & len(prefilter) - 1] = True
        return cls(
            size,
            hashes[offsets[:-1]],
            starts[offsets[:-1]],
            offsets,
            words.owners[starts],
            prefilter,
        )

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hash matches as parallel arrays of positions in ``hashes`` and window indices."""
        positions = np.flatnonzero(
            self.is_taken[hashes.view(np.int64) & len(self.is_taken) - 1]
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return np.repeat(positions, high - low), concat_ranges(low, high - low)


class BenchmarkIndex:
    """Index of benchmark word windows. A non-empty item shorter than the window size is indexed as one window."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self._item_ids = item_ids
        self._words = Words.normalised(texts)
        self._windows = []
        sizes = np.minimum(self._words.counts, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts, hashes = self._words.windows(size)
            size_mask = sizes[self._words.owners[starts]] == size
            self._windows.append(
                _WindowIndex.of(self._words, size, starts[size_mask], hashes[size_mask])
            )

    def scan(self, texts: Sequence[bytes]) -> Columns:
        """Return the word count, contaminated spans and matching benchmark item ids for each text."""
        words = Words.normalised(texts)
        is_hit = np.zeros(len(words), np.bool_)
        items: list[set[int]] = [set() for _ in texts]
        for index in self._windows:
            starts, hashes = words.windows(index.size)
            positions, windows = index.candidates(hashes)
            verified = _windows_equal(
                words, starts[positions], self._words, index.firsts[windows], index.size
            )
            starts = starts[positions[verified]]
            windows = windows[verified]
            is_hit |= span_mask(starts, starts + index.size, len(words))
            for i, window in set(
                zip(words.owners[starts].tolist(), windows.tolist(), strict=True)
            ):
                items[i].update(
                    index.items[
                        index.item_offsets[window] : index.item_offsets[window + 1]
                    ].tolist()
                )

        spans = [
            self._spans(words, is_hit, i, text) if items[i] else []
            for i, text in enumerate(texts)
        ]
        return (
            words.counts,
            spans,
            [
                sorted({self._item_ids[item] for item in matched} - {None})
                for matched in items
            ],
        )

    @staticmethod
    def _spans(
        words: Words, is_hit: np.ndarray, text_idx: int, text: bytes
    ) -> list[tuple[int, ...]]:
        word_range = slice(words.offsets[text_idx], words.offsets[text_idx + 1])
        spans = find_run_boundaries(is_hit[word_range]).reshape(-1, 2)
        offsets = np.column_stack(
            [
                words.starts[word_range][spans[:, 0]],
                words.ends[word_range][spans[:, 1] - 1],
            ]
        )
        offsets = code_point_offsets(text, offsets - words.text_starts[text_idx])
        return list(map(tuple, np.hstack([spans, offsets]).tolist()))


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``block_bytes``, excluding each one's longest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks = -(-num_blocks * max_size // block_bytes)


def _scan_benchmark_block(
    documents: DataFrame, block: DataFrame, window: int
) -> tuple[DataFrame, Broadcast]:
    index = documents.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(*block.toArrow().to_pydict().values(), window)
    )
    return (
        annotate(
            documents,
            "text",
            _SCAN_RESULT_SCHEMA,
            lambda texts: index.value.scan(texts),
        ),
        index,
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        return (
            F.when(span["end_word"] <= last["end_word"], acc)
            .when(
                span["first_word"] <= last["end_word"],
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)


def _find_hits_by_digest(
    documents: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return (digest, earlier) rows for texts matching any block. Only one block is held in memory at a time."""
    with Workspace() as workspace:
        hit_dfs = []
        for block in blocks:
            scanned, index = _scan_benchmark_block(
                documents.select("text"), block, window
            )
            hits = scanned.filter(F.size("spans") > 0).select(
                F.md5("text").alias("digest"), "spans", "item_ids"
            )
            hit_dfs.append(materialize(hits))
            index.destroy()
        aggs = (
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
        )
        return workspace.keep(
            reduce(DataFrame.union, hit_dfs)
            .groupBy("digest")
            .agg(F.struct(*aggs).alias("earlier"))
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``spans`` matching a benchmark window, their word count ``n_hit``, and ``item_ids``.

    Matching ignores ASCII punctuation and ASCII case. Each span has word and code point offsets,
    with exclusive ends. Item ids are deduplicated and sorted as strings. Items with a null id
    still match but are not listed, and items with no words never match.

    A benchmark larger than ``block_bytes`` is broadcast in blocks, with one scan per block.
    """
    *earlier_blocks, last_block = _blocks(benchmark, block_bytes)
    scanned, _ = _scan_benchmark_block(documents, last_block, window)
    if earlier_blocks:
        digest_col = unique_column_name(scanned, "digest")
        earlier_col = unique_column_name(scanned, "earlier")
        hits = _find_hits_by_digest(documents, earlier_blocks, window).toDF(
            digest_col, earlier_col
        )
        spans, item_ids = (
            F.concat(name, F.coalesce(F.col(earlier_col)[name], F.array()))
            for name in ("spans", "item_ids")
        )
        scanned = (
            join_lookup(
                scanned.withColumn(digest_col, F.md5("text")),
                hits,
                [digest_col],
                "left",
            )
            .withColumns(
                {
                    "spans": _merge_spans(spans),
                    "item_ids": F.sort_array(F.array_distinct(item_ids)),
                }
            )
            .drop(digest_col, earlier_col)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned.withColumn("n_hit", n_hit)


def _find_contamination_nested(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Find contamination with the input columns nested in a ``document`` struct to avoid name collisions."""
    return find_contamination(
        documents.select(F.struct("*").alias("document"), "text"), benchmark, window
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window and return the rest unchanged."""
    return (
        _find_contamination_nested(documents, benchmark, window)
        .filter(F.size("spans") == 0)
        .select("document.*")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows, the surrounding text and null values."""
    text = sanitize_text("text")
    starts = F.array_prepend(F.col("spans")["end"].cast("array<int>"), 0)
    ends = F.array_append(F.col("spans")["start"].cast("array<int>"), F.length(text))
    remaining = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "",
    )
    cleaned = F.col("document").withField(
        "text", F.when(F.size("spans") > 0, remaining).otherwise(F.col("text"))
    )
    return (
        _find_contamination_nested(documents, benchmark, window)
        .select(cleaned.alias("document"))
        .select("document.*")
    )
