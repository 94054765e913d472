"""Shared job utilities: the result type and the run directory that makes long jobs restartable."""

import json
import logging
from collections.abc import Callable
from functools import reduce
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import files

logger = logging.getLogger(__name__)

Model = TypeVar("Model")

SETTINGS_FILE = "_settings.json"


class JobResult(NamedTuple):
    """A job's main output DataFrame and its run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(df: DataFrame, output: str, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output DataFrame."""
    report = {"output": output, **metrics}
    logger.info("finished: %s", report)
    return JobResult(df, report)


def fingerprint(*dfs: DataFrame) -> str:
    """Return a content fingerprint of the DataFrames that is independent of row order."""
    hash_dfs = (df.select(F.xxhash64(F.lit(i), "*")) for i, df in enumerate(dfs))
    all_hashes_df = reduce(DataFrame.union, hash_dfs).toDF("hash")
    n_rows, hash_sum = all_hashes_df.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016X}"


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return fingerprint(files_df.select("path", "length", "modificationTime"))


def read_pinned_settings(spark: SparkSession, run_dir: str) -> dict[str, Any]:
    """Read the settings recorded by the first run in a directory."""
    return files.read_json(spark, f"{run_dir}/{SETTINGS_FILE}")


def pin_settings(spark: SparkSession, run_dir: str, **settings: Any) -> None:
    """Record the first run's settings, and raise `ValueError` if a later run's settings differ."""
    path = f"{run_dir}/{SETTINGS_FILE}"
    if not files.write_atomically(
        spark,
        path,
        lambda staging_path: files.write_json(spark, staging_path, settings),
    ):
        pinned_settings = read_pinned_settings(spark, run_dir)
        if pinned_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{run_dir} was started with {pinned_settings}, not with {settings}"
            )


class RunFolder:
    """A run directory in which each job stage is committed atomically.

    Rerunning the job in the same directory reuses completed stages and runs the rest. A run with
    different settings is rejected, so batch jobs include their input `fingerprint` in the settings.
    """

    def __init__(self, spark: SparkSession, path: str, **settings: Any):
        self.spark, self.path = spark, path
        pin_settings(spark, path, **settings)

    def stage(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Write a stage with `write_fn` unless it is already complete, and return its path."""
        path = f"{self.path}/{name}"
        if not files.write_atomically(self.spark, path, write_fn):
            logger.info("reusing %s", path)
        return path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a stage as Parquet unless it is already complete, and read it back."""
        return self.spark.read.parquet(
            self.stage(
                name, lambda staging_path: build_fn().write.parquet(staging_path)
            )
        )

    def model(
        self,
        name: str,
        fit_fn: Callable[[], Model],
        load_fn: Callable[[SparkSession, str], Model],
    ) -> Model:
        """Load a stage's model if it exists; otherwise fit, save and return it."""
        path = f"{self.path}/{name}"
        if files.exists(self.spark, path):
            return load_fn(self.spark, path)
        fitted_model = fit_fn()
        self.stage(
            name, lambda staging_path: fitted_model.save(self.spark, staging_path)
        )
        return fitted_model
