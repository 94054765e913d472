"""The NumPy steps that tasks apply to their own batches of rows.

A network's parameters are one flat vector: a row of input weights and a bias for each tanh unit,
then the output weights and the output bias.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An unused slot's velocity fades into subnormal numbers, on which processors are very slow.
VELOCITY_EPSILON = 1e-20


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The non-null lists of an Arrow column, all `width` long, as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], inputs: int
) -> Iterator[np.ndarray]:
    """Views of the matrices in a column of packed `block`s, with rows of (features, 1, label)."""
    for batch in batches:
        # Taking a value out of a binary column would copy it.
        column = batch["block"].cast(pa.large_binary())
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)
        for start, end in pairwise(bounds[column.offset :]):
            yield np.frombuffer(content[start:end]).reshape(-1, inputs + 2)


def split_layers(parameters: np.ndarray, hidden: int) -> tuple[np.ndarray, np.ndarray]:
    """Views of the hidden layer and the output layer of one network, or of a stack of them."""
    first = parameters[..., : -hidden - 1].reshape(*parameters.shape[:-1], hidden, -1)
    return first, parameters[..., -hidden - 1 :]


def _hidden_preactivations(first: np.ndarray, features: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum gives a row the same last digit wherever it stands in a batch.
    return np.einsum("ni,ji->nj", features, first[:, :-1]) + first[:, -1]


def _forward_output(second: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.einsum("...j,j->...", np.tanh(sums), second[:-1]) + second[-1]


def predict(weights: np.ndarray, hidden: int, features: np.ndarray) -> np.ndarray:
    """The network's answer for each row."""
    first, second = split_layers(weights, hidden)
    return _forward_output(second, _hidden_preactivations(first, features))


def sum_toggled_predictions(
    weights: np.ndarray, hidden: int, features: np.ndarray, slot: int
) -> list[float]:
    """The rows that offer a slot, and the summed predictions with it set to 0 and to 1."""
    first, second = split_layers(weights, hidden)
    others = first[:, :-1].copy()
    others[:, slot] = 0
    off = features @ others.T + first[:, -1]
    on = off + first[:, slot]
    return [
        np.sum(features[:, slot] > 0),
        _forward_output(second, off).sum(),
        _forward_output(second, on).sum(),
    ]


def select_greedy_additions(
    weights: np.ndarray,
    hidden: int,
    features: np.ndarray,
    first_slot: int,
    min_rise: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily switch on the empty slots that raise each row's prediction by over `min_rise`.

    Returns the start predictions, each row's slots in order (padded with -1) and the final ones.
    """
    first, second = split_layers(weights, hidden)
    effects = first[:, first_slot:-1].T
    sums = _hidden_preactivations(first, features)
    start = _forward_output(second, sums)
    current = start.copy()
    is_empty = features[:, first_slot:] == 0
    chosen = np.full(is_empty.shape, -1, np.int32)
    rows = np.arange(len(features))
    for step in range(len(effects)):
        if not len(rows):
            break
        outcomes = np.where(
            is_empty[rows], _forward_output(second, sums[rows, None] + effects), -np.inf
        )
        best = outcomes.argmax(axis=1)
        reached = outcomes.max(axis=1)
        rises = reached - current[rows] > min_rise
        rows, best = rows[rises], best[rises]
        current[rows] = reached[rises]
        sums[rows] += effects[best]
        is_empty[rows, best] = False
        chosen[rows, step] = first_slot + best
    return start, chosen, current


class SquaredErrorLoss:
    """A batch's summed squared error and its gradient, at weights that change in place.

    A batch has a row of (features, 1, label) per example; rows of zeros have no effect. With a
    stack of weights and a stack of batches, each network works on its own batch.
    """

    def __init__(self, weights: np.ndarray, hidden: int, batch: np.ndarray):
        self.first, second = split_layers(weights, hidden)
        self.second = second[..., None, :]
        self.outgoing = second[..., :-1, None]
        self.half_gradient = np.empty_like(weights)
        self.by_first, by_second = split_layers(self.half_gradient, hidden)
        self.by_second = by_second[..., None]
        columns = np.ascontiguousarray(batch.mT)
        self.rows = batch[..., :-1]
        self.columns = columns[..., :-1, :]
        self.labels = columns[..., -1:, :]
        self.units_and_bias = np.repeat(columns[..., -2:-1, :], hidden + 1, axis=-2)
        self.units = self.units_and_bias[..., :-1, :]

    def evaluate(self) -> np.ndarray:
        """Fill `half_gradient` by backpropagation and return the errors."""
        units = np.tanh(self.first @ self.columns, out=self.units)
        errors = self.second @ self.units_and_bias - self.labels
        np.matmul(self.units_and_bias, errors.mT, out=self.by_second)
        slopes = 1 - units * units
        slopes *= errors
        slopes *= self.outgoing
        np.matmul(slopes, self.rows, out=self.by_first)
        return errors


def nesterov_update(
    weights: np.ndarray, velocity: np.ndarray, step: np.ndarray, momentum: float
) -> None:
    """One update in place, where `step` is the gradient times the rate (Sutskever et al., 2013)."""
    velocity *= momentum
    velocity -= step
    weights += momentum * velocity - step


def _iter_replica_batches(
    blocks: Iterable[np.ndarray], replicas: int, batch_size: int
) -> Iterator[np.ndarray]:
    """The blocks' rows in order, as stacks of one batch per replica. Zeros fill the last batch.

    Only the last stack and those that span blocks are copies, so a shard is in memory once.
    """
    pieces, missing = [], replicas * batch_size
    for block in blocks:
        while len(block) >= missing:
            rows = (
                np.concatenate([*pieces, block[:missing]])
                if pieces
                else block[:missing]
            )
            yield rows.reshape(replicas, batch_size, -1)
            block = block[missing:]
            pieces = []
            missing = replicas * batch_size
        if len(block):
            pieces.append(block)
            missing -= len(block)
    if pieces:
        width = pieces[0].shape[1]
        rows = np.concatenate([*pieces, np.zeros((missing % batch_size, width))])
        yield rows.reshape(-1, batch_size, width)


def train_replicas(
    weights: np.ndarray,
    velocity: np.ndarray,
    hidden: int,
    blocks: Iterable[np.ndarray],
    *,
    replicas: int,
    epochs: int,
    batch_size: int,
    updates_per_batch: int,
    rate: float,
    momentum: float,
) -> np.ndarray:
    """Deal a shard's batches to replicas of a network and train them side by side.

    Returns one vector that can be added up over shards: the number of examples, then the replicas'
    velocities at the end and their weights after each epoch, summed by their numbers of examples.
    Every batch steps by the gradient of its own mean squared error, however short it is.
    """
    stacks, sizes = [], np.zeros(replicas)
    for dealt in _iter_replica_batches(blocks, replicas, batch_size):
        counts = dealt[:, :, -2].sum(axis=1)
        sizes[: len(dealt)] += counts
        stacks.append((dealt, 2 * rate / counts[:, None]))
    weights = np.tile(weights, (replicas, 1))
    velocity = np.tile(velocity, (replicas, 1))
    after_epochs = []
    for _ in range(epochs):
        for dealt, scale in stacks:
            busy_weights = weights[: len(dealt)]
            busy_velocity = velocity[: len(dealt)]
            loss = SquaredErrorLoss(busy_weights, hidden, dealt)
            for _ in range(updates_per_batch):
                loss.evaluate()
                nesterov_update(
                    busy_weights, busy_velocity, scale * loss.half_gradient, momentum
                )
            velocity[np.abs(velocity) < VELOCITY_EPSILON] = 0
        after_epochs.append(sizes @ weights)
    return np.concatenate([[sizes.sum()], sizes @ velocity, *after_epochs])


def sum_squared_errors(
    networks: np.ndarray, hidden: int, examples: np.ndarray
) -> np.ndarray:
    """The summed squared error of each network's weights on rows of (features, 1, label)."""
    answers = [
        np.tanh(examples[:, :-1] @ first.T) @ second[:-1] + second[-1]
        for first, second in zip(*split_layers(networks, hidden))
    ]
    return np.square(answers - examples[:, -1]).sum(axis=1)
