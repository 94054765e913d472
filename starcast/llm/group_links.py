"""Link matching members of groups of any size, without materialising pairs or collecting a group.

Each group is hash-partitioned into blocks of bounded weight, and each task returns only a spanning
forest of the links in its block. A few pivots from a large group are replicated to all its blocks.
Members connected to the most common pivot form the core and are already linked. Non-core members
(the `strays` blocks) are then compared with every block of the group, in tiles of two blocks. Every
pair is thus either compared or known to be connected, and a very large group of near-duplicates
costs about one comparison per member.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import batches, sampling
from starcast.operators.joins import lookup_join
from starcast.session import scratch_table, ship_library

# A matcher takes a tile and returns a function that selects the candidates matching a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Approximate number of pivots per large group, and the maximum fraction of a block they may fill.
PIVOTS, MAX_PIVOT_SHARE = 16, 0.25

TILE_KEYS = ("group", "low", "high")
FOREST_SCHEMA = "group bigint, id bigint, weight double, root bigint, anchor bigint, is_split boolean"
TILES_PER_BATCH = 256


def _iter_tiles(sorted_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in sorted_batches:
            keys = np.rec.fromarrays([batch[name].to_numpy() for name in TILE_KEYS])
            yield from (
                (keys.item(rows.start), batch[rows])
                for rows in batches.run_slices(keys)
            )

    for _, tile_slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([tile_slice for _, tile_slice in tile_slices])


def _build_spanning_forest(matcher: Matcher, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Label each row of a tile with the smallest id and smallest pivot id in its component."""
    find_matches = matcher(tile)
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_pivot = tile["is_pivot"].to_numpy(zero_copy_only=False)
    is_single_block = tile["low"][0] == tile["high"][0]
    roots = ids.copy()
    anchors = np.ma.masked_all_like(ids)
    unvisited = np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not unvisited[start]:
            continue
        unvisited[start], component = False, [start]
        for row in component:
            candidates = np.flatnonzero(
                unvisited & (is_single_block | (blocks != blocks[row]))
            )
            if len(candidates):
                matches = find_matches(row, candidates)
                unvisited[matches] = False
                component.extend(matches.tolist())
        roots[component] = ids[start]
        if is_pivot[component].any():
            anchors[component] = ids[component][is_pivot[component]].min()
    forest_cols = {
        "root": roots,
        "anchor": pa.array(anchors),
        "is_split": tile["is_split"],
    }
    return pa.record_batch(
        {name: tile[name] for name in ("group", "id", "weight")} | forest_cols
    )


def _iter_forest_batches(
    matcher: Matcher, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forests = map(partial(_build_spanning_forest, matcher), _iter_tiles(rows))
    while chunk := list(islice(forests, TILES_PER_BATCH)):
        yield pa.concat_batches(chunk)


def _link_tiles(rows: DataFrame, matcher: Matcher) -> DataFrame:
    # Tiles cost far more to process than their size suggests, so AQE must not coalesce partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = rows.repartition(num_partitions, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "id"
    )
    forests = shuffled.mapInArrow(partial(_iter_forest_batches, matcher), FOREST_SCHEMA)
    return scratch_table(
        forests.filter(F.col("is_split") | (F.col("id") != F.col("root")))
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _link_within_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum("weight")).alias("blocks")
    )
    joined = lookup_join(
        members, scratch_table(sizes.filter(F.col("blocks") > 1)), "group", "left"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    pivot_fraction = F.least(PIVOTS / F.col("members"), MAX_PIVOT_SHARE / num_blocks)
    is_pivot = (num_blocks > 1) & (sampling.draw("id", "group") < pivot_fraction)
    pivot_blocks = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1))
    rows = joined.join(payloads, "id").select(
        "*",
        (num_blocks > 1).alias("is_split"),
        is_pivot.alias("is_pivot"),
        F.explode(pivot_blocks.otherwise(F.array(_assign_block(num_blocks)))).alias(
            "block"
        ),
    )
    tiled = rows.withColumns({"low": F.col("block"), "high": F.col("block")})
    return _link_tiles(tiled.drop("members", "blocks"), matcher)


def _link_across_blocks(
    forests: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    members = forests.groupBy("group", "id", "weight").agg(
        F.min("anchor").alias("anchor")
    )
    anchor_weights = members.groupBy("group", "anchor").agg(
        F.sum("weight").alias("weight")
    )
    totals = anchor_weights.groupBy("group").agg(
        F.max(F.when(F.isnotnull("anchor"), F.struct("weight", "anchor"))).alias(
            "core"
        ),
        F.sum("weight").alias("weight"),
    )
    core_weight = F.coalesce("core.weight", F.lit(0.0))
    block_counts = totals.filter(F.col("weight") > core_weight).select(
        "group",
        F.col("core.anchor").alias("core"),
        F.ceil(F.col("weight") - core_weight).alias("strays"),
        F.ceil(core_weight).alias("cores"),
    )
    joined = lookup_join(members, scratch_table(block_counts), "group").join(
        payloads, "id"
    )

    # Non-core blocks are numbered first. Core blocks do not need to be compared with each other.
    n_noncore = F.col("strays")
    n_core = F.col("cores")
    in_core = F.col("anchor") == F.col("core")
    block = F.when(in_core, n_noncore + _assign_block(n_core)).otherwise(
        _assign_block(n_noncore)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_core, n_noncore).otherwise(n_noncore + n_core) - 1
    )
    rows = joined.select(
        "*", block.alias("block"), F.explode(partners).alias("partner")
    )
    tiled = rows.withColumns(
        {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
            "is_split": F.lit(False),
            "is_pivot": F.lit(False),
        }
    )
    return _link_tiles(
        tiled.drop("anchor", "core", "strays", "cores", "partner"), matcher
    )


def link_groups(members: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges (`id`, `root`) with the same connected components as all within-group matches.

    `members` has `group`, `id` and `weight`, the fraction of one block that the member occupies.
    `payloads` has one row per `id` with the columns that the matcher reads.
    """
    ship_library(members.sparkSession)
    forests = _link_within_blocks(members, payloads, matcher)
    split_forests = forests.filter("is_split")
    if not split_forests.isEmpty():
        forests = forests.unionByName(
            _link_across_blocks(split_forests, payloads, matcher)
        )
    return forests.filter(F.col("id") != F.col("root")).select("id", "root")
