"""Distributed connected components using graph contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.session import scratch_table, ship_library

EDGES_PER_CHUNK = 2**20


def _to_star_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite the edges so each node points directly to the smallest node in its component."""
    edges = pa.Table.from_batches(chunk)
    nodes, (left, right) = np.unique([edges["id"], edges["root"]], return_inverse=True)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"id": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in edges:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _to_star_edges(chunk)
            chunk = []
    if chunk:
        yield _to_star_edges(chunk)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`id`) to the smallest node in its component (`root`).

    Every input edge (`id`, `root`) must point to the smaller node. Each iteration contracts the
    edges within each partition, then replaces every edge's target with that target's smallest
    neighbour (based on Kiveris et al., SoCC 2014). The edge count never grows, and the edges of a
    high-degree node stay spread across partitions. Each iteration is materialised to shared
    storage, and the loop runs until convergence.
    """
    ship_library(edges.sparkSession)
    while True:
        shuffled = (
            edges.select("id", "root")
            .distinct()
            .repartition("id")
            .sortWithinPartitions("id")
        )
        star_edges = scratch_table(
            shuffled.mapInArrow(_contract, "id bigint, root bigint")
        )
        root_bounds = scratch_table(
            star_edges.groupBy("id").agg(
                F.min("root").alias("lowest"), F.max("root").alias("highest")
            )
        )
        next_roots = root_bounds.select(F.col("id").alias("root"), "lowest")
        jumps = lookup_join(star_edges, next_roots, "root", "left")
        conflicts = root_bounds.filter("lowest < highest")
        chains = jumps.filter(F.isnotnull("lowest"))
        if conflicts.select("id").union(chains.select("id")).count() == 0:
            return root_bounds.select("id", F.col("lowest").alias("root"))
        edges = jumps.select("id", F.coalesce("lowest", "root").alias("root"))
