"""Tests for SetSketch properties and near-duplicate clustering against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import set_sketch, shingles
from starcast.llm.components import connected_components
from starcast.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    cluster_duplicates,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_sorted,
    generate_text,
    words,
)

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)


def compute_sketches(*sets):
    return set_sketch.sketch(np.concatenate(sets), np.array(list(map(len, sets))), 252)


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(texts, width):
    sets, roots = [shingle_set(text, width) for text in texts], list(range(len(texts)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted((roots[j], roots[i]))
                roots = [low if root == high else root for root in roots]
    return [(i, len(sets[i]), root, i == root) for i, root in enumerate(roots)]


def apply_random_edits(base_words, seed, num_edits):
    rng = random.Random(seed)
    edited = list(base_words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{seed}-{position}"
    return " ".join(edited)


def test_sketches_are_mergeable_and_independent_of_order_and_batching():
    left, right, union = compute_sketches(
        ELEMENTS[:3], ELEMENTS[1:5000], ELEMENTS[:5000][::-1]
    )
    empty, standalone = compute_sketches(ELEMENTS[:0], ELEMENTS[:3])
    assert np.array_equal(set_sketch.merge(left, right), union)
    assert np.array_equal(standalone, left) and left.all() and not empty.any()


@pytest.mark.parametrize("shift, jaccard", [(0, 1), (10, 0.8), (30, 0.5), (90, 0)])
def test_joint_estimates_are_accurate_and_keep_pairs_at_threshold(shift, jaccard):
    estimates = []
    for chunk in ELEMENTS.reshape(-1, 200):
        pair = compute_sketches(chunk[:90], chunk[shift : shift + 90])
        estimates.append(
            set_sketch.JointEstimate(pair[0], 90, pair[1:], np.array([90]))
        )
    similarities = [estimate.jaccard() for estimate in estimates]
    assert abs(np.mean(similarities) - jaccard) < 0.01 and np.std(similarities) < 0.04
    assert {estimate.may_reach(0.8)[0] for estimate in estimates} == {jaccard >= 0.8}


@pytest.mark.parametrize("width", [1, 2, 5])
@pytest.mark.parametrize("make_sets", [shingles.hashed_sets, shingles.numbered_sets])
def test_shingle_intersection_sizes_match_reference(make_sets, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "A a a",
        "a\x00",
        "abcdefgh abcdefghi",
        generate_text(1),
        generate_text(1, 30),
    ]
    actual = [set(values.tolist()) for values in make_sets(pa.array(texts), width)]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_clusters_skewed_groups_chains_and_shared_passages_with_small_blocks(
    spark, at_scale
):
    base_words = words(1, 80)
    chain_words = words(2, 400)
    passage = generate_text(3, 70)
    texts = [
        apply_random_edits(base_words, seed, 1 + seed % 6) for seed in range(120)
    ] + [" ".join(base_words)] * 30
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(seed, 12)}" for seed in range(10, 50)]
    random.Random(0).shuffle(texts)
    settings = DuplicateSettings(shingle_words=2, block_rows=16)
    clusters_df = cluster_duplicates(documents(spark, texts), settings)
    assert collect_sorted(clusters_df) == brute_force_clusters(texts, 2)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    w_words = [f"w{i}" for i in range(104)]
    x_words = [f"x{i}" for i in range(104)]
    texts = [
        " ".join(tokens) for tokens in (w_words, w_words[:84], x_words, x_words[:83])
    ]
    prefix = generate_text(1, 100_000)
    texts += [
        f"{prefix} {generate_text(2, 50_000)}",
        f"{prefix} {generate_text(3, 50_000)}",
        prefix,
        f"A {prefix}",
    ]
    rows = collect_sorted(cluster_duplicates(documents(spark, texts)))
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = [
        ("a", 2, generate_text(1)),
        ("b", 1, generate_text(1)),
        ("b", 1, generate_text(1)),
        ("c", None, generate_text(1)),
    ]
    rows += [("d", 3, None), ("e", 4, None)]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "kept string, doc_id int, text string")
    )
    assert_same_rows(deduplicated_df.collect(), [rows[1], *rows[3:]])


def test_duplicating_every_row_preserves_clusters(spark):
    texts = [
        apply_random_edits(words(base_seed, 100), seed, 1)
        for base_seed in range(5)
        for seed in range(2)
    ]
    docs_df = documents(spark, texts)
    clusters_df = cluster_duplicates(
        docs_df.union(docs_df), DuplicateSettings(shingle_words=2)
    )
    assert collect_sorted(clusters_df) == sorted(brute_force_clusters(texts, 2) * 2)


def test_distinct_texts_with_same_key_are_clustered_and_retained_together(spark):
    rows = [
        (0, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (1, None),
        (2, generate_text(2)),
    ]
    rows += [
        (3, generate_text(3)),
        (3, generate_text(4)),
        (3, generate_text(4)),
        (4, f"{generate_text(4)} more"),
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string")
    assert [
        row.component_id for row in collect_sorted(cluster_duplicates(docs_df))
    ] == [0] * 5 + [3] * 4
    assert_same_rows(drop_near_duplicates(docs_df).collect(), [rows[0], *rows[5:7]])


def test_connected_components_of_long_path_and_star_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 2000)] * 2
    actual = connected_components(
        create_df(spark, edges, "id bigint, root bigint")
    ).collect()
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in range(1001, 2001)
    ]
    assert sorted(actual) == expected
