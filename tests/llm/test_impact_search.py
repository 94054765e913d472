"""Tests for top-k search, checked against a brute-force reference."""

import numpy as np
import pytest

from starcast.llm.impact_search import RESCORE_FRACTION, ImpactIndex, top_k
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query, k, allowed):
    scores = vectors @ query
    top_indices = sorted(
        np.flatnonzero(allowed).tolist(), key=lambda i: (-scores[i], i)
    )[:k]
    return top_indices, scores[top_indices].tolist()


@pytest.mark.parametrize("spread, width", [(1, 3), (3, 16), (200, 64), (10**8, 8)])
def test_index_is_exact_with_ties_zeros_and_large_values(spread, width):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, width))
    vectors[::7] = 0
    index = ImpactIndex(vectors)
    for query_id in range(60):
        allowed = np.arange(len(vectors)) != query_id
        indices, scores = index.search(vectors[query_id], 5, allowed)
        assert (indices.tolist(), scores.tolist()) == brute_force_top_k(
            vectors, vectors[query_id], 5, allowed
        )


def test_prunes_most_candidates_before_rescoring():
    vectors = np.floor(np.random.default_rng(1).normal(0, 32, (4000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(vectors)
    allowed = np.ones(len(vectors), bool)
    candidate_counts = [
        len(index.possible_members(query, 5, allowed)) for query in vectors[:30]
    ]
    assert np.median(candidate_counts) <= RESCORE_FRACTION * len(vectors)


def test_sharded_search_handles_identical_vectors_and_duplicate_rows(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (450, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_df(
        spark, [*rows, *rows[:40], (None, [9] * 6), (500, [9, None])], VECTORS_SCHEMA
    )
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        4,
        shard_rows=100,
        block_rows=20,
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 450, 10)
        for rank, hit in enumerate(
            zip(
                *brute_force_top_k(
                    vectors, vectors[query_id], 4, np.arange(450) != query_id
                )
            ),
            1,
        )
    ]
    assert_same_rows(result_df.collect(), expected)


def test_supports_separate_query_table_with_different_dimension(spark):
    vectors_df = create_df(spark, [(1, [2]), (2, [])], VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df,
        create_df(spark, [(1, [-3, 5])], VECTORS_SCHEMA),
        5,
        skip_own=False,
        shard_rows=1,
    )
    assert_same_rows(result_df.collect(), [(1, 1, 2, 0), (1, 2, 1, -6)])


def test_raises_on_score_overflow():
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        ImpactIndex(vectors).search(vectors[0], 1, np.ones(2, bool))
