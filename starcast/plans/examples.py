"""Queries that split, profile and export the stored training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import EXAMPLE_KEY, EXAMPLE_WIDTH
from starcast.jobs import exports
from starcast.models.slot_index import SlotIndex
from starcast.operators import examples, splits
from starcast.session import scratch_path
from starcast.sources import csv_matrix, outputs
from starcast.sources.tables import load, scan, table_path


def _load_usable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.filter_usable_examples(
        load(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )


def _read_keyed_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    lines = csv_matrix.read_csv_lines(spark, path, key_type="bigint")
    parsed = csv_matrix.parse_matrix(lines, width)
    return parsed.select(F.col("line_no").alias(EXAMPLE_KEY), "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split."""
    labels = scan(spark, data_dir, "rated_examples").drop("features")
    return splits.train_test_split(labels, EXAMPLE_KEY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 680 examples and write the train and test files."""
    rated_examples = load(spark, data_dir, "rated_examples")
    return exports.export_holdout(rated_examples, scratch_path(spark, "holdout")).rows


def shuffle_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example a minibatch and position that stay fixed across epochs."""
    usable_examples = examples.filter_usable_examples(
        scan(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )
    return splits.shuffle_minibatches(usable_examples.drop("features"), EXAMPLE_KEY)


def export_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the usable examples through aligned label and feature CSV files."""
    rated_examples = load(spark, data_dir, "rated_examples")
    return exports.export_training_set(
        rated_examples, scratch_path(spark, "training-set")
    ).rows


def sink_csv_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labels of the usable examples to CSV and read them back."""
    path = scratch_path(spark, "labels")
    csv_matrix.write_labels(_load_usable_examples(spark, data_dir), path, EXAMPLE_KEY)
    return _read_keyed_csv(spark, path, 1).select(
        EXAMPLE_KEY, F.col("features")[0].alias("label")
    )


def sink_csv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of the usable examples to CSV and read them back."""
    path = scratch_path(spark, "features")
    csv_matrix.write_features(_load_usable_examples(spark, data_dir), path, EXAMPLE_KEY)
    return _read_keyed_csv(spark, path, EXAMPLE_WIDTH)


def sink_parquet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable examples to Parquet as MLlib vectors and read them back."""
    path = scratch_path(spark, "vector-table")
    outputs.write_vector_table(_load_usable_examples(spark, data_dir), path)
    return outputs.read_examples(spark, path)


def scan_parquet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored training table the same way jobs do, including unusable rows."""
    return outputs.read_examples(spark, table_path(data_dir, "rated_examples"))


def categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify feature slots with at most 40 distinct values and return their value counts."""
    rated_examples = scan(spark, data_dir, "rated_examples")
    return exports.find_categorical_slots(
        rated_examples, scratch_path(spark, "slot-levels")
    ).rows


def index_categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with low-cardinality feature slots encoded as category indices."""
    usable_examples = examples.filter_usable_examples(
        scan(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )
    return SlotIndex.fit(usable_examples).transform(usable_examples).drop("features")


def feature_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each slot's range, spread and label correlation, as models use unscaled features."""
    return examples.feature_slot_profile(_load_usable_examples(spark, data_dir))


def approx_split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature slot's thresholds for 32 equal-frequency bins."""
    return examples.approx_split_thresholds(_load_usable_examples(spark, data_dir))
