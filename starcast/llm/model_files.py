"""Save and load a small model's weights as one NumPy archive on any Spark-accessible file system."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from starcast.sources import files


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Atomically write named arrays to a new file."""
    files.require_absent(spark, path)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_atomically(
        spark,
        path,
        lambda tmp_path: files.write_bytes(spark, tmp_path, buffer.getvalue()),
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays`. Pickle is disabled to prevent code execution."""
    with np.load(
        io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        return dict(archive)
