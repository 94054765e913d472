"""Exact top-k search by integer inner product, over impact-ordered posting lists.

Vectors are hash-partitioned by id into shards, and queries into blocks. Both have bounded size, so
many identical vectors do not skew a single task. Each shard is cogrouped with each block once, and
only its top k per query reach the final ranking. Nothing is broadcast or collected.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm import batches
from starcast.session import run_concurrently, ship_library

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

# Number of quantisation levels on each side of zero, per dimension.
IMPACT_LEVELS = 24

# Fractions of a query's segments after which to check for early termination. The scan stops once
# at most RESCORE_FRACTION of the shard can still be in the top k.
EARLY_TERMINATION_POINTS = (0.5, 0.7, 0.85, 1.0)
RESCORE_FRACTION = 1 / 16

# Accumulators are doubles, so bounds are widened by this fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-9


class ImpactIndex:
    """Inverted index of one shard, with each dimension's rows segmented by quantised impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._peaks = np.abs(vectors.astype(float)).max(axis=0)
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions].astype(float)
        levels = np.floor(values / self._peaks[dimensions] * IMPACT_LEVELS).astype(
            np.int64
        )
        segments = dimensions * (2 * IMPACT_LEVELS + 1) + levels
        order = np.argsort(segments, kind="stable")
        starts = batches.run_starts(segments[order])
        min_values = np.minimum.reduceat(values[order], starts)
        max_values = np.maximum.reduceat(values[order], starts)
        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(np.r_[starts, len(rows)])
        self._dimensions = dimensions[order][starts]
        self._first_segments = batches.run_starts(self._dimensions)
        self._impacts = (max_values + min_values) / 2
        self._errors = (max_values - min_values) / 2

    def possible_members(
        self, query: np.ndarray, k: int, allowed_mask: np.ndarray
    ) -> np.ndarray:
        """Return the allowed rows that cannot be pruned from the top k.

        Segments are accumulated in descending order of absolute contribution. A row is in at most
        one segment per dimension, so its remaining gain is bounded by the sum over all dimensions
        of the best unprocessed segment's contribution or a processed segment's quantisation error.
        """
        candidates = np.flatnonzero(allowed_mask)
        magnitudes = np.abs(query.astype(float))
        max_score = magnitudes @ self._peaks
        if max_score >= 2.0**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        gains = query[self._dimensions] * self._impacts
        errors = magnitudes[self._dimensions] * self._errors
        upper_bounds = np.maximum(gains + errors, 0)
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        split_points = [
            math.ceil(fraction * len(order)) for fraction in EARLY_TERMINATION_POINTS
        ]
        scores = np.where(allowed_mask, 0.0, -np.inf)
        for segments in filter(len, np.split(order, split_points)):
            if len(candidates) <= max(k, RESCORE_FRACTION * len(scores)):
                break
            rows = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            contributions = np.repeat(gains[segments], self._sizes[segments])
            scores += np.bincount(rows, contributions, len(scores))
            upper_bounds[segments] = errors[segments]
            max_gain = np.maximum.reduceat(upper_bounds, self._first_segments).sum()
            threshold = (self.vectors[np.argpartition(scores, -k)[-k:]] @ query).min()
            candidates = np.flatnonzero(
                scores >= threshold - max_gain - ROUNDING_TOLERANCE * max_score
            )
        return candidates

    def search(
        self, query: np.ndarray, k: int, allowed_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top k allowed rows and their exact scores. Ties go to the lower row index."""
        candidates = self.possible_members(query, k, allowed_mask)
        scores = self.vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vectors of the deduplicated rows, sorted by id."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    unique_rows = np.unique(np.column_stack([table["id"].to_numpy(), matrix]), axis=0)
    return unique_rows[:, 0].copy(), unique_rows[:, 1:].copy()


def _search_shard(k: int, skip_own: bool, shard: pa.Table, block: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _to_padded_matrix(
            shard
        ), _to_padded_matrix(block)
        index = ImpactIndex(vectors)
        n_dims = vectors.shape[1]
        queries = np.pad(queries, ((0, 0), (0, n_dims)))[:, :n_dims]
        for query_id, query in zip(query_ids, queries):
            rows, scores = index.search(query, k, (ids != query_id) | (not skip_own))
            results.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def quantise_vector(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(key_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return typed_df.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the k integer vectors with the highest inner product for each query, or all if fewer.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller id. With
    `skip_own`, a query never matches the row with the same id. Rows with a null id, vector or
    component are dropped, and duplicate rows count once. Short or empty vectors are zero-padded.
    The result is empty if either input is empty, and other columns are ignored. Raises an error if
    scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    n_vectors, n_queries = run_concurrently(spark, [vectors.count, queries.count])
    partition_counts = {
        "shard": max(1, math.ceil(n_vectors / shard_rows)),
        "block": max(1, math.ceil(n_queries / block_rows)),
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        replicated = _filter_valid_vectors(df, key_col, vector_col).select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(partition_counts[partition_col]))
            .cast("int")
            .alias(partition_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
            ).alias(replica_col),
        )
        return replicated.groupBy("shard", "block")

    cogrouped = partition_and_replicate(vectors, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        partial(_search_shard, k, skip_own),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
