"""Derive surrogate keys from row positions for files that have no key column."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.session import checkpoint

SPLIT_COLUMNS = ["_input", "_file", "_start"]


def with_split_metadata(scan: DataFrame, input_index: int = 0) -> DataFrame:
    """Add columns identifying each row's file split. Apply directly to a file scan or stream."""
    split_values = [
        F.lit(input_index),
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
    ]
    return scan.withColumns(dict(zip(SPLIT_COLUMNS, split_values)))


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Replace split metadata with a global `position`, `file_name` and `file_line` (1-based).

    Rows are numbered within their file split without a shuffle, then offset using the row counts
    of the splits (one small record each). Spark's file splits depend on the executors available
    at the time, so the scan is checkpointed to prevent recomputation.
    """
    indexed = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    splits = indexed.groupBy(SPLIT_COLUMNS).agg(
        F.max("_row").alias("last"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("_input", "_file").orderBy("_start")
    offsets = splits.select(
        *SPLIT_COLUMNS,
        (F.sum("size").over(Window.orderBy(*SPLIT_COLUMNS)) - F.col("last")).alias(
            "_shift"
        ),
        (F.sum("size").over(file_window) - F.col("last")).alias("_file_shift"),
    )
    return lookup_join(indexed, checkpoint(offsets), SPLIT_COLUMNS, "left").select(
        *df.drop(*SPLIT_COLUMNS).columns,
        (F.col("_row") + F.col("_shift")).alias("position"),
        F.substring_index("_file", "/", -1).alias("file_name"),
        (F.col("_row") + F.col("_file_shift")).alias("file_line"),
    )


def with_file_position(name: str, *scans: DataFrame) -> DataFrame:
    """Union raw file scans and number their rows from 1, ordered by scan and then by file name."""
    combined = reduce(
        DataFrame.union, (with_split_metadata(scan, i) for i, scan in enumerate(scans))
    )
    packed = combined.select(*SPLIT_COLUMNS, F.struct(*scans[0].columns).alias("row"))
    return assign_line_numbers(packed).select(F.col("position").alias(name), "row.*")
