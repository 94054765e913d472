"""A neural network regressor with one tanh hidden layer and a linear output, plus persistence."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import EXAMPLE_WIDTH, HIDDEN_UNITS, SEED
from starcast.functions.literals import literal_table
from starcast.models.network_math import split_layers
from starcast.operators.sizing import collect_bounded
from starcast.sources import files, tables

PARAMETER_KINDS = ("W1", "b1", "W2", "b2")

# Parquet readers skip files with a leading underscore, so the directory still loads as a table.
TRAINING_METADATA_FILE = "_training.json"


def parameter_names(inputs: int, hidden: int) -> list[tuple[str, int, int]]:
    """Return (param, i, j) for each flat vector element, where i is an input and j a hidden unit."""
    names = []
    for j in range(hidden):
        names += [("W1", i, j) for i in range(inputs)] + [("b1", 0, j)]
    return names + [("W2", 0, j) for j in range(hidden)] + [("b2", 0, 0)]


def read_parameters(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved network as a DataFrame of (param, i, j, weight, velocity)."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no saved network at {path}")
    return tables.read_parquet(spark, path, "network_weights")


@dataclass(frozen=True, eq=False)
class Network:
    """Network weights, the momentum velocities needed to resume training, and per-epoch losses."""

    inputs: int
    hidden: int
    weights: np.ndarray
    velocity: np.ndarray
    losses: tuple[float, ...] = ()

    @classmethod
    def initial(cls, inputs: int, hidden: int = HIDDEN_UNITS, seed: int = SEED) -> Self:
        """Create a network with Xavier initialization (Glorot and Bengio, 2010) and zero biases."""
        rng = np.random.default_rng(seed)
        weights = np.zeros((inputs + 2) * hidden + 1)
        hidden_layer, output_layer = split_layers(weights, hidden)
        hidden_layer[:, :-1] = rng.normal(
            0, np.sqrt(2 / (inputs + hidden)), (hidden, inputs)
        )
        output_layer[:-1] = rng.normal(0, np.sqrt(2 / (hidden + 1)), hidden)
        return cls(inputs, hidden, weights, np.zeros_like(weights))

    @property
    def epochs(self) -> int:
        """The number of completed training epochs."""
        return len(self.losses)

    def loss_history(self, spark: SparkSession) -> DataFrame:
        """Return (epoch, mse) for each epoch, numbered from 1."""
        return literal_table(spark, enumerate(self.losses, 1), "epoch int, mse double")

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return (param, i, j, weight, velocity) for each parameter."""
        values = zip(
            parameter_names(self.inputs, self.hidden), self.weights, self.velocity
        )
        rows = ((*name, weight, velocity) for name, weight, velocity in values)
        return literal_table(spark, rows, tables.SCHEMAS["network_weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as Parquet, and the shape and losses as JSON, to a new directory."""
        kinds, input_indices, unit_indices = zip(
            *parameter_names(self.inputs, self.hidden)
        )
        columns = {
            "param": kinds,
            "i": pa.array(input_indices, pa.int32()),
            "j": pa.array(unit_indices, pa.int32()),
            "weight": self.weights,
            "velocity": self.velocity,
        }
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), sink)
        files.write_bytes(
            spark, f"{path}/parameters.parquet", sink.getvalue().to_pybytes()
        )
        metadata = {"inputs": self.inputs, "hidden": self.hidden, "losses": self.losses}
        files.write_json(spark, f"{path}/{TRAINING_METADATA_FILE}", metadata)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        inputs: int = EXAMPLE_WIDTH,
        hidden: int = HIDDEN_UNITS,
    ) -> Self:
        """Load a saved network, falling back to the given shape if it has no metadata file.

        Missing parameters default to 0, and parameters outside the shape are ignored.
        """
        params_df = read_parameters(spark, path)
        losses = ()
        if files.exists(spark, f"{path}/{TRAINING_METADATA_FILE}"):
            metadata = files.read_json(spark, f"{path}/{TRAINING_METADATA_FILE}")
            inputs, hidden, losses = (
                metadata["inputs"],
                metadata["hidden"],
                tuple(metadata["losses"]),
            )
        valid_df = params_df.filter(
            F.col("param").isin(*PARAMETER_KINDS)
            & F.col("i").between(0, inputs - 1)
            & F.col("j").between(0, hidden - 1)
        )
        rows = collect_bounded(
            valid_df, len(PARAMETER_KINDS) * inputs * hidden, "parameters"
        )
        if not rows and params_df.isEmpty():
            raise ValueError(f"the saved network at {path} holds no parameters")
        saved_params = {
            (row.param, row.i, row.j): (row.weight, row.velocity) for row in rows
        }
        pairs = [
            saved_params.get(name, (0.0, 0.0))
            for name in parameter_names(inputs, hidden)
        ]
        weights, velocity = map(np.array, zip(*pairs))
        return cls(inputs, hidden, weights, velocity, losses)
