"""Near-duplicate clustering with SetSketch: LSH banding, likelihood estimation, then verification.

1. Sketch each text without a shuffle, then deduplicate texts with identical shingle sets.
2. Bucket together the texts that match on all registers of a band.
3. Within each bucket, cluster the pairs whose joint estimate may reach the threshold.
4. Within each cluster, verify edges on the full shingle sets. Only clustered texts are shuffled.

Steps 3 and 4 emit spanning forests rather than all pairs. Bucket and cluster sizes are not capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm import batches, set_sketch, shingles
from starcast.llm.components import connected_components
from starcast.llm.group_links import link_groups
from starcast.operators.joins import lookup_join
from starcast.session import scratch_table


@dataclass(frozen=True)
class DuplicateSettings:
    """Similarity, LSH banding and block size settings for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability (1 - threshold^band_size)^bands:
    3 in a million by default, and 2 in a billion at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_size: int = 6
    block_rows: int = 2048
    block_bytes: int = 4 * 2**20


def _compute_sketches(settings: DuplicateSettings, texts: pa.Array) -> pa.Array:
    shingle_sets = shingles.hashed_sets(texts, settings.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    registers = set_sketch.sketch(
        np.concatenate(shingle_sets), sizes, settings.bands * settings.band_size
    )
    return batches.struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        registers=pa.array(map(np.ndarray.tobytes, registers), pa.binary()),
    )


class _CandidateFilter:
    """Uses sketches to find the rows of a tile that may be near duplicates of a given row."""

    def __init__(self, settings: DuplicateSettings, tile: pa.RecordBatch):
        self._threshold = settings.threshold
        self._sizes = tile["n_shingles"].to_numpy()
        packed, _ = batches.buffers(tile["registers"])
        self._registers = packed.view(set_sketch.REGISTER).reshape(len(tile), -1)
        # By Hoeffding's bound, pairs with fewer matching registers can be rejected without
        # computing a likelihood.
        n_registers = self._registers.shape[1]
        self._least_equal = n_registers * self._threshold - math.sqrt(
            n_registers * set_sketch.EVIDENCE / 2
        )

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = _passes_size_filter(self._sizes, row, candidates, self._threshold)
        row_registers = self._registers[row]
        candidate_registers = self._registers[candidates]
        is_close = (candidate_registers == row_registers).sum(
            axis=1, dtype=np.int32
        ) >= self._least_equal
        candidates = candidates[is_close]
        if not len(candidates):
            return candidates
        row_size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        estimate = set_sketch.JointEstimate(
            row_registers, row_size, candidate_registers[is_close], candidate_sizes
        )
        return candidates[estimate.may_reach(self._threshold)]


class _Verifier:
    """Finds a row's near duplicates in a tile by exact Jaccard similarity, in integer arithmetic."""

    def __init__(self, settings: DuplicateSettings, tile: pa.RecordBatch):
        self._threshold = Fraction(settings.threshold).limit_denominator()
        self._sets = shingles.numbered_sets(tile["text"], settings.shingle_words)
        self._sizes = np.array(list(map(len, self._sets)))
        self._is_own = np.zeros(self._sizes.sum(), bool)

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = _passes_size_filter(
            self._sizes, row, candidates, float(self._threshold)
        )
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._is_own[self._sets[row]] = True
        is_shared = self._is_own[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._is_own[self._sets[row]] = False
        intersection = np.add.reduceat(
            is_shared, batches.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = self._sizes[row] + sizes - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]


def _passes_size_filter(
    sizes: np.ndarray, row: int, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Filter candidates by set size ratio, an upper bound on Jaccard similarity.

    One element of slack allows for rounding error.
    """
    row_size = sizes[row]
    other_sizes = sizes[candidates]
    return candidates[
        np.minimum(row_size, other_sizes) + 1
        >= threshold * np.maximum(row_size, other_sizes)
    ]


def _find_candidate_buckets(
    sketches: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the members of each bucket with two or more rows, deduplicating identical buckets."""
    band_bytes = settings.band_size * set_sketch.REGISTER.itemsize
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("registers", 1 + band * band_bytes, band_bytes)
        )
        for band in range(settings.bands)
    )
    banded = sketches.select(F.explode(F.array(*bucket_keys)).alias("group"), "id")
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("id").alias("lowest"),
        F.sum(F.hash("id")).alias("checksum"),
    )
    by_membership = buckets.filter(F.col("members") > 1).groupBy(
        "members", "lowest", "checksum"
    )
    unique_buckets = scratch_table(
        by_membership.agg(F.min("group").alias("group")).select("group")
    )
    return scratch_table(lookup_join(banded, unique_buckets, "group", "left_semi"))


def _find_near_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return verified edges (`id`, `root`) connecting all near duplicates among distinct sets."""
    row_weight = F.lit(1 / settings.block_rows)
    buckets = _find_candidate_buckets(sketches, settings).withColumn(
        "weight", row_weight
    )
    candidates = connected_components(
        link_groups(buckets, sketches, partial(_CandidateFilter, settings))
    )
    roots = candidates.select(F.col("root").alias("id"), "root").distinct()
    clusters = scratch_table(
        candidates.unionByName(roots).withColumnRenamed("root", "group")
    )

    weight = F.greatest(row_weight, F.octet_length("text") / settings.block_bytes)
    members = scratch_table(
        lookup_join(texts, clusters, "id").distinct().withColumn("weight", weight)
    )
    return link_groups(
        members.drop("text"), members.select("id", "text"), partial(_Verifier, settings)
    )


def cluster_duplicates(
    docs: DataFrame,
    settings: DuplicateSettings = DuplicateSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents and return each one's integer key, `n_shingles`, `component_id` and `kept`.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least the
    threshold. `component_id` is the smallest key in the connected component, and the document with
    that key is marked `kept`.

    Null or wordless texts have no shingles and no edges. Long texts are not truncated. Rows with a
    null key have no edges and are kept. Rows that share a key are treated as one document with the
    edges of all their texts: they are not deduplicated and get the same cluster. Other columns are
    ignored.
    """
    texts = docs.select(
        F.col(key_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    return_type = "n_shingles bigint, fingerprint binary, registers binary"
    sketch_udf = batches.make_text_udf(
        docs.sparkSession, partial(_compute_sketches, settings), return_type
    )
    sketched = texts.select("id", sketch_udf("text").alias("sketch"))
    sketches = scratch_table(sketched.select("id", "sketch.*"))

    is_eligible = F.isnotnull("id") & (F.col("n_shingles") > 0)
    by_fingerprint = sketches.filter(is_eligible).groupBy("fingerprint")
    fingerprint_stats = by_fingerprint.agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    canonical_ids = scratch_table(
        fingerprint_stats.filter(F.col("rows") > 1).drop("rows")
    )
    joined = lookup_join(
        sketches.filter(is_eligible), canonical_ids, "fingerprint", "left"
    )
    singletons, representatives = (
        joined.filter(condition).select("id", "n_shingles", "registers")
        for condition in (F.isnull("first"), F.col("id") == F.col("first"))
    )
    unique_sketches = singletons.union(representatives.distinct())
    exact_edges = joined.filter(F.col("id") > F.col("first")).select(
        "id", F.col("first").alias("root")
    )

    roots = connected_components(
        exact_edges.union(_find_near_duplicate_edges(texts, unique_sketches, settings))
    )
    component_id = F.coalesce("root", "id")
    return lookup_join(sketches, roots, "id", "left").select(
        F.col("id").alias(key_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: DuplicateSettings = DuplicateSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `cluster_duplicates` marks as kept, with their columns unchanged.

    If several rows share a kept key, one row is retained per distinct text.
    """
    clusters = cluster_duplicates(docs, settings, key_col, text_col).filter(
        F.isnotnull(key_col)
    )
    key_stats = clusters.groupBy(key_col).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = scratch_table(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    result = lookup_join(docs, duplicate_keys.select(key_col), key_col, "left_anti")
    repeated_keys = duplicate_keys.filter("kept").select(key_col)
    if not repeated_keys.isEmpty():
        deduplicated = lookup_join(
            docs, repeated_keys, key_col, "left_semi"
        ).dropDuplicates([key_col, text_col])
        result = result.unionByName(deduplicated)
    return result.to(docs.schema)
