"""Clustering of exact and near-duplicate documents using Order MinHash.

Identical texts are deduplicated first. Texts that share a sketch form a bucket, and buckets with the
same lowest-ranked member form a neighbourhood, so a group of duplicates is compared once rather than
once per sketch. Candidate pairs are never materialized: each task receives size-bounded groups of
texts (cells) and returns only the edges needed to connect them.

Neighbourhoods too large for one cell are merged where they overlap, then hash-partitioned into cells, with a
few anchor texts replicated to every cell. This connects a large cluster of near duplicates in linear time.
An exact overlap bound then prunes texts that cannot match any other component, and large clusters that
cannot match each other. The rest are compared block by block, so no match within a bucket is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.order_minhash import (
    EPSILON,
    SimilarityConfig,
    sketch_texts,
    find_spanning_edges,
)
from ordermill.llm.reach import compute_overlap_bounds
from ordermill.llm.tasks import (
    Columns,
    annotate,
    map_partitions,
    columns_except,
    unique_column_name,
    to_utf8_bytes,
)
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_lookup, repartition_for_compute
from ordermill.operators.ranking import first_per_group, top_n_per_group
from ordermill.sources.scratch import Workspace, materialize

# Approximate number of texts per block. A text has weight 1, plus 1 per ``BYTES_PER_WEIGHT`` bytes.
BLOCK_WEIGHT = 128
BYTES_PER_WEIGHT = 32 * 1024
ANCHORS = 8
# Size multiplier for blocks compared pairwise, since each text is replicated once per other block.
PAIRED_BLOCK_FACTOR = 4

_LINKS_PER_BATCH = 10_000
# Sentinel exclusion group id that never collides with a component id.
_FLOODS = -1


def _text_digest() -> Column:
    return F.unhex(F.sha2(to_utf8_bytes("text"), 256)).substr(1, 16)


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("neighbourhood", "node"), F.col(block_count_col))


def _distinct_texts(sketched: DataFrame) -> DataFrame:
    """Return one row per digest, with its smallest id, its number of copies and a unique ``node`` id."""
    texts = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("weight").alias("weight"),
        F.first("sketches").alias("sketches"),
    )
    return materialize(texts.withColumn("node", F.monotonically_increasing_id()))


def _build_neighbourhoods(texts: DataFrame) -> DataFrame:
    """Return (neighbourhood, node, weight) for texts that share a bucket with another text."""
    entries = texts.select(
        "node",
        "weight",
        F.xxhash64("digest").alias("rank"),
        F.explode("sketches").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("rank").alias("neighbourhood"), F.count("*").alias("size")
    )
    members = join_lookup(
        entries.drop("rank"), buckets.filter("size > 1").drop("size"), ["bucket"]
    )
    return materialize(members.select("neighbourhood", "node", "weight").distinct())


def _find_oversized_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return (neighbourhood, total, blocks) for neighbourhoods whose total weight exceeds one block."""
    totals = members.groupBy("neighbourhood").agg(F.sum("weight").alias("total"))
    return materialize(
        totals.withColumn("blocks", _blocks(F.col("total"))).filter("blocks > 1")
    )


def _merge_oversized_neighbourhoods(
    members: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Merge each oversized neighbourhood into one that is the largest for at least a third of its members by weight.

    Otherwise a large cluster of near duplicates fills one neighbourhood per sketch and is shuffled once for each.
    """
    largest = F.max(F.struct("total", "neighbourhood")).over(
        Window.partitionBy("node")
    )["neighbourhood"]
    oversized_members = join_lookup(members, oversized, ["neighbourhood"]).withColumn(
        "home", largest
    )
    votes = oversized_members.groupBy("neighbourhood", "total", "home").agg(
        F.sum("weight").alias("votes")
    )
    best_target = F.max(F.struct("votes", "home"))["home"].alias("home")
    merge_targets = (
        votes.filter("3 * votes >= total").groupBy("neighbourhood").agg(best_target)
    )
    merged = join_lookup(members, merge_targets, ["neighbourhood"], "left")
    merged = merged.withColumn("neighbourhood", F.coalesce("home", "neighbourhood"))
    return materialize(merged.select(members.columns).distinct())


def _verified_links(
    cells: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between near-duplicate components in each cell of (neighbourhood, cell, side, node, component)."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        edges = []
        for _, cell in itertools.groupby(rows, key=lambda row: row[:2]):
            _, _, sides, components, texts = zip(*cell, strict=True)
            edges += find_spanning_edges(
                texts, np.array(components), np.array(sides), similarity
            )
            if len(edges) >= _LINKS_PER_BATCH:
                yield list(zip(*edges, strict=True))
                edges = []
        yield np.array(edges, np.int64).reshape(-1, 2).T

    cell_texts = join_lookup(cells, contents, ["node"]).select(
        "neighbourhood", "cell", "side", "component", "text"
    )
    partitioned = repartition_for_compute(
        cell_texts, "neighbourhood", "cell"
    ).sortWithinPartitions("neighbourhood", "cell")
    return map_partitions(partitioned, "node bigint, component bigint", find_edges)


def _build_anchored_cells(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Build one cell per neighbourhood. Oversized ones get a cell per block, with anchors replicated to each."""
    joined = join_lookup(members, oversized, ["neighbourhood"], "left")
    assigned = joined.select(
        "neighbourhood", F.coalesce(_block_id("blocks"), F.lit(0)).alias("cell"), "node"
    )
    anchors = top_n_per_group(
        joined.dropna(), ["neighbourhood"], [F.xxhash64("node")], ANCHORS, "rank"
    )
    replicated = anchors.select(
        "neighbourhood", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "node"
    )
    return assigned.union(replicated).withColumns(
        {"side": F.col("node"), "component": F.col("node")}
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_linkable_members(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another component in their neighbourhood, and add an ``is_distinctive`` flag.

    A distinctive text, such as a filled-in form or one that only quotes a passage, has too little overlap
    to match a text of its own size. It can only match shorter, non-distinctive texts.
    """
    size, reach = F.col("size"), F.col("reach")
    bounds = compute_overlap_bounds(contents, members, similarity).filter(
        reach >= (similarity.threshold - EPSILON) * size
    )
    members = materialize(
        members.join(bounds, "node").withColumn("is_distinctive", reach < size)
    )
    shortest = (
        members.filter("NOT is_distinctive")
        .groupBy("neighbourhood")
        .agg(F.min(size).alias("shortest"))
    )
    return join_lookup(
        members,
        shortest,
        ["neighbourhood"],
        "left_semi",
        where=reach >= F.col("shortest"),
    )


def _with_exclusion_groups(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``camp``, a group with no new internal edges: a component, or all large components that cannot match.

    A large component's unmerged outliers share its shingles, so bounds between large components in the
    same neighbourhood are recomputed without them.
    """
    keys = ["neighbourhood", "component"]
    large_components = (
        members.groupBy(keys)
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > BLOCK_WEIGHT)
    )
    shared_neighbourhoods = materialize(
        large_components.groupBy("neighbourhood")
        .agg(F.count("*").alias("floods"))
        .filter("floods > 1")
    )
    if shared_neighbourhoods.isEmpty():
        return members.withColumn("camp", F.col("component"))
    candidates = join_lookup(
        members,
        join_lookup(
            large_components, shared_neighbourhoods, ["neighbourhood"], "left_semi"
        ),
        keys,
        "left_semi",
    )
    unmatchable = (
        compute_overlap_bounds(contents, candidates, similarity)
        .filter("reach < size")
        .select("node", F.lit(_FLOODS).alias("camp"))
    )
    return materialize(
        members.join(unmatchable, "node", "left").withColumn(
            "camp", F.coalesce("camp", "component")
        )
    )


def _build_remaining_cells(members: DataFrame) -> DataFrame:
    """Build a cell for each pair of blocks that could contain a new edge.

    A neighbourhood's blocks are numbered in order: ``outer`` blocks, the ``inner`` blocks of its largest exclusion
    group, then blocks of ``distinctive`` texts outside that group. Only outer blocks are paired within their category.
    """
    weight, outer, inner, distinctive = map(
        F.col, ["weight", "outer", "inner", "distinctive"]
    )
    exclusion_groups = members.groupBy("neighbourhood", "camp").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("is_distinctive").cast("int")).alias("distinctive"),
    )
    largest = F.max(F.struct("weight", "camp", "distinctive"))
    remaining_weight = F.sum(weight) - largest["weight"]
    distinctive_weight = F.sum(distinctive) - largest["distinctive"]
    weights = {
        "outer": remaining_weight - distinctive_weight,
        "inner": largest["weight"],
        "distinctive": distinctive_weight,
    }
    block_counts = (
        _blocks(total / PAIRED_BLOCK_FACTOR).alias(category)
        for category, total in weights.items()
    )
    layout = exclusion_groups.groupBy("neighbourhood").agg(
        largest["camp"].alias("largest"), *block_counts
    )

    def assign_block(category: str, first: Column, skipped: Column) -> Column:
        return F.struct(
            (first + _block_id(category)).alias("block"),
            first.alias("first"),
            skipped.alias("skipped"),
        )

    assignment = (
        F.when(F.col("camp") == F.col("largest"), assign_block("inner", outer, inner))
        .when(
            F.col("is_distinctive"),
            assign_block("distinctive", outer + inner, distinctive),
        )
        .otherwise(assign_block("outer", F.lit(0), F.lit(0)))
    )
    n_blocks = outer + inner + distinctive
    block = F.col("own.block")
    step = F.col("step")
    assigned = join_lookup(
        members, layout.filter(outer + distinctive > 0), ["neighbourhood"]
    ).withColumn("own", assignment)
    paired = assigned.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_blocks - F.col("own.skipped") - 1))
    )
    other_block = F.when(step < F.col("own.first"), step).otherwise(
        step + F.col("own.skipped")
    )
    cell = F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
    side = F.when(block == other_block, F.col("node")).otherwise(block)
    return paired.select(
        "neighbourhood", cell.alias("cell"), side.alias("side"), "node", "component"
    )


def _find_components(
    documents: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for each text connected to a smaller node id by verified edges."""
    members = _build_neighbourhoods(texts)
    candidates = texts.join(members.select("node").distinct(), "node").select(
        "digest", "node"
    )
    deduped = documents.select(
        _text_digest().alias("digest"), to_utf8_bytes("text").alias("text")
    ).dropDuplicates(["digest"])
    contents = materialize(deduped.join(candidates, "digest").drop("digest"))

    oversized = _find_oversized_neighbourhoods(members)
    if has_oversized := not oversized.isEmpty():
        members = _merge_oversized_neighbourhoods(members, oversized)
        oversized = _find_oversized_neighbourhoods(members)
    components = connected_components(
        _verified_links(_build_anchored_cells(members, oversized), contents, similarity)
    )
    if not has_oversized:
        return components

    oversized_members = materialize(
        _with_components(
            join_lookup(members, oversized, ["neighbourhood"], "left_semi"), components
        )
    )
    linkable = _with_exclusion_groups(
        materialize(_filter_linkable_members(oversized_members, contents, similarity)),
        contents,
        similarity,
    )
    edges = materialize(
        _verified_links(_build_remaining_cells(linkable), contents, similarity)
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _build_duplicate_classes(
    documents: DataFrame, sketched: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (digest, class_id, class_size, leads) for each text in a class with more than one document."""
    with Workspace() as workspace:
        texts = _distinct_texts(sketched)
        labelled = _with_components(
            texts.drop("sketches"), _find_components(documents, texts, similarity)
        )
        canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
            "leader"
        )
        classes = labelled.groupBy("component").agg(
            canonical, F.sum("copies").alias("class_size")
        )
        duplicates = join_lookup(
            labelled, classes.filter("class_size > 1"), ["component"]
        )
        is_canonical = (F.col("digest") == F.col("leader.digest")).alias("leads")
        return workspace.keep(
            duplicates.select(
                "digest",
                F.col("leader.doc_id").alias("class_id"),
                "class_size",
                is_canonical,
            )
        )


def _sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketched = annotate(
        documents.select("doc_id", "text"),
        "text",
        "sketches array<bigint>",
        lambda texts: [sketch_texts(texts, similarity)],
    )
    weight = F.least(
        1 + F.floor(F.length(to_utf8_bytes("text")) / BYTES_PER_WEIGHT),
        F.lit(max(1, BLOCK_WEIGHT // 4)),
    )
    return materialize(
        sketched.select(
            "doc_id", _text_digest().alias("digest"), weight.alias("weight"), "sketches"
        )
    )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, class_size, kept) for each row. A class is a connected component of near duplicates.

    The smallest id becomes the ``class_id``, and that document is marked ``kept``. Null ids sort last,
    and ties are broken by text hash. Words are compared with ASCII punctuation removed and A-Z
    lowercased. A text without words only matches identical texts, and null is treated as empty.
    """
    sketched = _sketch_documents(documents, similarity)
    classes = _build_duplicate_classes(documents, sketched, similarity)
    return join_lookup(
        sketched.select("doc_id", "digest"), classes, ["digest"], "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (
            F.isnull("leads")
            | F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
        ).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per class found by :func:`find_near_duplicates`.

    Ties between rows with the same id and text are broken by sorting their other columns as JSON.
    """
    digest_col = unique_column_name(documents, "digest")
    with Workspace() as workspace:
        classes = workspace.keep(
            _build_duplicate_classes(
                documents, _sketch_documents(documents, similarity), similarity
            )
        )
    order = [
        F.asc_nulls_last("doc_id"),
        F.to_json(F.struct(*columns_except(documents, "text"))),
    ]
    deduped = first_per_group(
        documents.withColumn(digest_col, _text_digest()), [digest_col], order
    )
    non_canonical = classes.filter(~F.col("leads")).select(
        F.col("digest").alias(digest_col)
    )
    return deduped.join(non_canonical, digest_col, "left_anti").drop(digest_col)
