"""Connected components using the alternating algorithm of Kiveris et al. (SoCC 2014).

Edges point from the higher node to the lower. Each iteration moves them towards the smallest node of
their component, until every component is a star. The iteration count is logarithmic in the longest
path, the edge count never grows, and no node's neighbours are collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_lookup
from ordermill.sources.scratch import Workspace, materialize

# Approximate number of edges a task contracts at a time.
LINKS_PER_SHORTCUT = 1_000_000


def _lowest_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its lower node to that node's lowest neighbour."""
    joined = join_lookup(links, _lowest_neighbours(links, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    joined = join_lookup(links, _lowest_neighbours(links, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _contract_local_edges(links: DataFrame) -> DataFrame:
    """Contract chunks of edges into stars within each partition. This saves iterations and needs no shuffle."""
    chunk_size = LINKS_PER_SHORTCUT

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < chunk_size
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
            table = pa.Table.from_batches(chunk)
            nodes, endpoints = np.unique(
                np.concatenate([table["high"], table["low"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    return links.mapInArrow(contract_partition, "high bigint, low bigint")


def _are_stars(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    is_unconverged = ((F.max("points_down") == 1) & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for an edge list of two integer columns; a component's id is its smallest node.

    The smallest node itself has no row. Only the current iteration and its input are kept on disk.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    with Workspace() as workspace:
        initial_links = materialize(
            edges.select(
                F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
            )
        )
        links = materialize(
            _contract_local_edges(
                initial_links.coalesce(1 + initial_links.count() // LINKS_PER_SHORTCUT)
            )
        )
        workspace.release(initial_links)
        while not _are_stars(links):
            with Workspace() as iteration_workspace:
                next_links = iteration_workspace.keep(
                    _contract_local_edges(_small_star(materialize(_large_star(links))))
                )
            workspace.release(links)
            links = next_links
        return workspace.keep(links).toDF("node", "component")
