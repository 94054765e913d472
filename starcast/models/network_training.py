"""Distributed network training. Only parameters are exchanged; examples stay on the executors.

Minibatch training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): network replicas
train on their own batches for several epochs and are then averaged. A shard is the set of batches
processed by one task. Full-batch training sums exact gradients. Both modes write checkpoints and
resume from the latest one.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import BATCH_SIZE, HIDDEN_UNITS, SEED
from starcast.functions.numeric import deterministic_uniform
from starcast.models import network_math
from starcast.models.network import Network
from starcast.operators.partial_sums import sum_over_partitions
from starcast.operators.sizing import shard_count
from starcast.session import cached
from starcast.sources import files

logger = logging.getLogger(__name__)

# Each task holds its shard in memory, so cap the number of values per shard (64 MiB).
MAX_SHARD_CELLS = 2**23

# The network is tiny, so it takes several replicas per NumPy call to saturate a core.
REPLICAS_PER_SHARD = 8


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Replicas are averaged and checkpointed every `epochs_per_sync`."""

    hidden: int = HIDDEN_UNITS
    epochs: int = 200
    batch_size: int = BATCH_SIZE
    updates_per_batch: int = 10
    rate: float = 0.01
    momentum: float = 0.9
    seed: int = SEED
    epochs_per_sync: int = 20

    def __post_init__(self):
        counts = (
            self.epochs,
            self.batch_size,
            self.updates_per_batch,
            self.epochs_per_sync,
        )
        if min(self.hidden, *counts) < 1:
            raise ValueError(f"counts must be positive in {self}")


def _find_latest_checkpoint(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest checkpoint in `folder`, or None if there is none."""
    checkpoints = files.children(spark, folder)
    return f"{folder}/{checkpoints[-1]}" if checkpoints else None


def _save_checkpoint(spark: SparkSession, folder: str, network: Network) -> None:
    if not np.isfinite([network.weights, network.velocity]).all():
        raise FloatingPointError(
            f"training diverged by epoch {network.epochs}; lower the rate"
        )
    path = f"{folder}/epoch-{network.epochs:06d}"
    files.write_atomically(
        spark, path, lambda staging_path: network.save(spark, staging_path)
    )
    logger.info("epoch %d: training loss %.6f", network.epochs, network.losses[-1])


def _pack_blocks(examples: DataFrame, width: int) -> DataFrame:
    """Serialize examples as binary (features, 1, label) matrices, cheap to cache and reread."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = network_math.as_matrix(batch["features"], width)
            block = np.column_stack(
                [features, np.ones(len(batch)), batch["label"].to_numpy()]
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    return examples.select("features", "label").mapInArrow(pack_batches, "block binary")


def _mix_shards(
    blocks: DataFrame, network: Network, settings: TrainingSettings, replicas: int
) -> Network:
    """Train all replicas from the same state until the next sync, then average by example count.

    Each epoch's loss is the MSE over all examples, using the averaged weights after that epoch.
    """
    initial_state = (network.weights, network.velocity, network.hidden)
    inputs = network.inputs
    train_kwargs = {
        "replicas": replicas,
        "epochs": min(settings.epochs_per_sync, settings.epochs - network.epochs),
        "batch_size": settings.batch_size,
        "updates_per_batch": settings.updates_per_batch,
        "rate": settings.rate,
        "momentum": settings.momentum,
    }

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shard = network_math.unpack_blocks(batches, inputs)
        return network_math.train_replicas(*initial_state, shard, **train_kwargs)

    totals = sum_over_partitions(blocks, train_shard)
    means = (totals[1:] / totals[0]).reshape(-1, len(network.weights))
    velocity = means[0]
    epoch_weights = means[1:]
    hidden = network.hidden

    def evaluate_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shard = network_math.unpack_blocks(batches, inputs)
        return sum(
            network_math.sum_squared_errors(epoch_weights, hidden, block)
            for block in shard
        )

    losses = (sum_over_partitions(blocks, evaluate_shard) / totals[0]).tolist()
    return replace(
        network,
        weights=epoch_weights[-1],
        velocity=velocity,
        losses=(*network.losses, *losses),
    )


def train_minibatch(
    examples: DataFrame,
    key: str,
    width: int,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> Network:
    """Train on valid (key, label, features) rows, resuming from any checkpoint in `folder`.

    A single shuffle partitions the examples by a pseudorandom value derived from their key. Each
    shard is sorted by that value and split into batches that are reused in every epoch.
    """
    spark = examples.sparkSession
    checkpoint_path = _find_latest_checkpoint(spark, folder)
    if checkpoint_path:
        network = Network.load(spark, checkpoint_path)
    else:
        network = Network.initial(width, settings.hidden, settings.seed)
    if network.epochs >= settings.epochs:
        return network

    n_batches = math.ceil(examples.count() / settings.batch_size)
    if n_batches == 0:
        logger.warning("no training rows, so the network keeps its starting weights")
        return network
    max_shard_batches = max(1, MAX_SHARD_CELLS // (settings.batch_size * (width + 2)))
    n_shards = shard_count(n_batches, max_shard_batches)
    replicas = max(1, min(REPLICAS_PER_SHARD, n_batches // n_shards))
    shuffle_key = deterministic_uniform(key, settings.seed, "shuffle")
    sharded_df = examples.select(key, "label", "features").repartitionById(
        n_shards, (shuffle_key * n_shards).cast("int")
    )
    with cached(
        _pack_blocks(sharded_df.sortWithinPartitions(shuffle_key, key), width)
    ) as blocks:
        while network.epochs < settings.epochs:
            network = _mix_shards(blocks, network, settings, replicas)
            _save_checkpoint(spark, folder, network)
    return network


def _full_batch_update(
    blocks: DataFrame, network: Network, settings: TrainingSettings
) -> Network:
    weights = network.weights.copy()
    velocity = network.velocity.copy()
    inputs, hidden = network.inputs, network.hidden

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(len(weights) + 2)
        for examples in network_math.unpack_blocks(batches, inputs):
            loss = network_math.SquaredErrorLoss(weights, hidden, examples)
            squared_error = np.sum(loss.evaluate() ** 2)
            totals += np.concatenate(
                [[len(examples), squared_error], 2 * loss.half_gradient]
            )
        return totals

    totals = sum_over_partitions(blocks, sum_gradients)
    means = np.zeros(len(weights) + 1) if totals is None else totals[1:] / totals[0]
    network_math.nesterov_update(
        weights, velocity, settings.rate * means[1:], settings.momentum
    )
    return replace(
        network,
        weights=weights,
        velocity=velocity,
        losses=(*network.losses, float(means[0])),
    )


def train_full_batch(
    start: Network,
    examples: DataFrame,
    folder: str,
    updates: int,
    settings: TrainingSettings = TrainingSettings(),
) -> Network:
    """Run `updates` steps from `start`, each using the exact gradient over all valid rows.

    Each step counts as an epoch and is checkpointed in `folder` so an interrupted run can resume.
    """
    spark = examples.sparkSession
    checkpoint_path = _find_latest_checkpoint(spark, folder)
    network = Network.load(spark, checkpoint_path) if checkpoint_path else start
    with cached(_pack_blocks(examples, start.inputs)) as blocks:
        while network.epochs < start.epochs + updates:
            network = _full_batch_update(blocks, network, settings)
            _save_checkpoint(spark, folder, network)
    return network
