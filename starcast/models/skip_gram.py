"""Skip-gram with negative sampling (Mikolov et al., 2013), with the vocabulary held in DataFrames.

The loss depends only on the corpus's (word, context) co-occurrence counts. Spark counts the pairs
and partitions them into a grid of blocks by word hash and context hash, which splits up even the
most frequent word. In each epoch, every block trains local replicas of the vectors it needs, and
each vector's replicas are then averaged, weighted by count. Counts are integers, rows are sorted
and sampling is seeded, so the vectors do not depend on partitioning, the cluster or task retries.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import ship_library

WINDOW_SIZE = 5
EPOCHS = 2
STEPS_PER_EPOCH = 4
LEARNING_RATE = 0.7

MIN_GRID_SIDE = 2
PAIRS_PER_BLOCK = 2_000_000

# Vectors are rounded to multiples of this value so that their sums are exact in any order.
PRECISION = 2.0**-20

BLOCK_KEYS = ("grid_row", "grid_column")
REPLICA_SCHEMA = (
    "grid_row bigint, grid_column bigint, is_context boolean, id bigint, word string, "
    "weight double, vector array<float>"
)


def init_vectors(
    ids: np.ndarray, width: int, seed: int, is_context: bool
) -> np.ndarray:
    """Initialize pseudorandom vectors deterministically from each word's hash.

    Context vectors have roughly unit norm. Word vectors start near zero, so all blocks train them
    in the shared coordinate system defined by the context vectors.
    """
    lookup_table = np.random.default_rng([seed % 2**32, is_context]).normal(
        size=(8, 256, width)
    )
    id_bytes = ids.astype("<i8").view(np.uint8).reshape(-1, 8)
    total = sum(
        lookup_table[byte_index, id_bytes[:, byte_index]] for byte_index in range(8)
    )
    return total / math.sqrt(8 * width) * (1 if is_context else 0.02)


def _count_pairs(sentences: DataFrame, column: str, grid_side: int) -> DataFrame:
    """Return each pair's block and co-occurrence count `n`, weighting closer words more heavily."""
    offsets = F.array(
        *(F.lit(offset) for offset in range(-WINDOW_SIZE, WINDOW_SIZE + 1) if offset)
    )
    tokens_df = sentences.select(
        F.transform(column, lambda word: F.xxhash64(word)).alias("ids"),
        F.col(column).alias("words"),
    ).select("ids", F.posexplode("words").alias("pos", "word"))
    return (
        tokens_df.withColumn("step", F.explode(offsets))
        .withColumn("context", F.get("ids", F.col("pos") + F.col("step")))
        .filter(F.isnotnull("context"))
        .groupBy("word", "context")
        .agg(F.sum(WINDOW_SIZE + 1 - F.abs("step")).alias("n"))
        .withColumn("id", F.xxhash64("word"))
        .withColumns(
            {
                "grid_row": F.pmod("id", grid_side),
                "grid_column": F.pmod("context", grid_side),
            }
        )
    )


def _run_adagrad_steps(
    vectors: list[np.ndarray],
    pairs: list[np.ndarray],
    counts: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run AdaGrad in place on a block's word and context vectors, stored one row per dimension.

    Each pair samples one negative context per step. A word's negative samples are stratified over
    the context frequency distribution and have the same total weight as its positive pairs.
    """
    word_indices, context_indices = pairs
    degrees = np.bincount(word_indices)
    ranks = np.arange(len(word_indices)) - (np.cumsum(degrees) - degrees)[word_indices]
    context_cdf = np.cumsum(np.bincount(context_indices, counts))[:-1] / counts.sum()
    weights = np.r_[
        counts, -(np.bincount(word_indices, counts) / degrees)[word_indices]
    ]
    squared_grad_sums = [np.full(matrix.shape[1], 1e-12) for matrix in vectors]
    for _ in range(STEPS_PER_EPOCH):
        quantiles = (ranks + rng.random(len(word_indices))) / degrees[word_indices]
        indices = (
            np.tile(word_indices, 2),
            np.r_[context_indices, np.searchsorted(context_cdf, quantiles)],
        )
        scores = sum(
            word[indices[0]] * context[indices[1]] for word, context in zip(*vectors)
        )
        score_grads = weights * (1 - np.tanh(np.sign(weights) * scores / 2)) / 2
        for target, other in ((0, 1), (1, 0)):
            gradient = np.stack(
                [
                    np.bincount(indices[target], score_grads * row[indices[other]])
                    for row in vectors[other]
                ]
            )
            squared_grad_sums[target] += np.square(gradient).sum(axis=0)
            vectors[target] += (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[target])
            )


def _as_list_array(matrix: np.ndarray) -> pa.Array:
    values = pa.array(matrix.astype(np.float32).ravel())
    return pa.FixedSizeListArray.from_arrays(values, matrix.shape[1]).cast(
        pa.list_(pa.float32())
    )


def _as_matrix(copies: pa.Table) -> np.ndarray:
    return (
        copies["vector"].combine_chunks().flatten().to_numpy().reshape(len(copies), -1)
    )


def _train_block(
    width: int, seed: int, number: int, pairs: pa.Table, copies: pa.Table | None
) -> pa.Table:
    """Train one block for epoch `number`, starting from the previous epoch's averaged `copies`."""
    pairs = pairs.sort_by([("id", "ascending"), ("context", "ascending")])
    block_key = [pairs[name][0].as_py() for name in BLOCK_KEYS]
    counts = pairs["n"].to_numpy()
    word_ids, first_indices, word_indices = np.unique(
        pairs["id"], return_index=True, return_inverse=True
    )
    context_ids, context_indices = np.unique(pairs["context"], return_inverse=True)
    if copies is None:
        initial_vectors = [init_vectors(word_ids, width, seed, False)]
        initial_vectors += [init_vectors(context_ids, width, seed, True)]
    else:
        sorted_replicas = copies.sort_by(
            [("is_context", "ascending"), ("id", "ascending")]
        )
        initial_vectors = np.split(_as_matrix(sorted_replicas), [len(word_ids)])
    vectors = [np.array(matrix.T, float, order="C") for matrix in initial_vectors]
    _run_adagrad_steps(
        vectors,
        [word_indices, context_indices],
        counts,
        np.random.default_rng([seed % 2**32, number, *block_key]),
    )

    ids = np.r_[word_ids, context_ids]
    words = pairs["word"].take(first_indices)
    return pa.table(
        {name: np.full(len(ids), value) for name, value in zip(BLOCK_KEYS, block_key)}
        | {
            "is_context": np.arange(len(ids)) >= len(word_ids),
            "id": ids,
            "word": pa.concat_arrays(
                [*words.chunks, pa.nulls(len(context_ids), words.type)]
            ),
            "weight": np.r_[
                np.bincount(word_indices, counts), np.bincount(context_indices, counts)
            ],
            "vector": _as_list_array(np.hstack(vectors).T),
        }
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Replace each replica of a vector with the weighted mean of all its replicas."""
    copies = copies.sort_by([(name, "ascending") for name in ("id", *BLOCK_KEYS)])
    _, group_starts, group_indices = np.unique(
        copies["id"], return_index=True, return_inverse=True
    )
    weights = copies["weight"].to_numpy()[:, None]
    means = np.add.reduceat(
        _as_matrix(copies) * weights, group_starts
    ) / np.add.reduceat(weights, group_starts)
    return copies.drop_columns(["part", "vector"]).append_column(
        "vector", _as_list_array(means[group_indices])
    )


def _merge_replicas(copies: pa.Table) -> pa.Table:
    averaged = _average_replicas(copies)
    return averaged.take(np.unique(averaged["id"], return_index=True)[1])


def train(sentences: DataFrame, column: str, width: int, seed: int) -> DataFrame:
    """Train embeddings and return (word, vector) for each word in the arrays in `column`.

    The arrays must not contain nulls. In a single-word sentence, the word is its own context.
    """
    ship_library(sentences.sparkSession)
    words = F.col(column)
    sentences = sentences.select(
        F.when(F.size(words) == 1, F.concat(words, words))
        .otherwise(words)
        .alias(column)
    )
    n_tokens = sentences.agg(F.sum(F.size(column))).first()[0] or 0
    grid_side = max(
        MIN_GRID_SIDE,
        math.ceil(math.sqrt(2 * WINDOW_SIZE * n_tokens / PAIRS_PER_BLOCK)),
    )
    pairs = _count_pairs(sentences, column, grid_side)

    def sync_replicas(copies: DataFrame, average_fn=_average_replicas) -> DataFrame:
        bucketed_df = copies.withColumn("part", F.pmod("id", grid_side * grid_side))
        return bucketed_df.groupBy("is_context", "part").applyInArrow(
            average_fn, REPLICA_SCHEMA
        )

    copies = pairs.groupBy(*BLOCK_KEYS).applyInArrow(
        lambda block: _train_block(width, seed, 0, block, None), REPLICA_SCHEMA
    )
    for epoch in range(1, EPOCHS):
        cogrouped = pairs.groupBy(*BLOCK_KEYS).cogroup(
            sync_replicas(copies).groupBy(*BLOCK_KEYS)
        )
        copies = cogrouped.applyInArrow(
            partial(_train_block, width, seed, epoch), REPLICA_SCHEMA
        )
    rounded_vector = F.transform("vector", lambda x: F.rint(x / PRECISION) * PRECISION)
    embeddings_df = sync_replicas(copies.filter(~F.col("is_context")), _merge_replicas)
    return embeddings_df.select("word", rounded_vector.alias("vector"))
