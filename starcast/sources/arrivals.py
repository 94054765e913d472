"""Streaming sources that read raw lines from directories of JSON Lines or headerless CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import json_dumps, quarantine, tables
from starcast.sources.file_positions import SPLIT_COLUMNS, assign_line_numbers

# Each micro-batch offsets its line IDs by a multiple of this, so IDs increase across batches.
LINES_PER_BATCH = 2**40


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = tables.FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files in a directory. Use `keyed` to add keys to each micro-batch."""
    text_stream = spark.readStream.options(
        **tables.stream_options(files_per_batch)
    ).text(path)
    return json_dumps.with_file_metadata(text_stream)


def keyed(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Add the key columns used by the raw line tables to a micro-batch read from text files.

    JSON lines get a `line_id` in arrival order. For CSV, `subset` is the file name without its
    extension and `line_no` is the position within the file, so feature and label files are
    matched by name. Batches from other sources are returned unchanged.
    """
    if not set(SPLIT_COLUMNS) <= set(batch_df.columns):
        return batch_df
    return assign_line_numbers(batch_df).select(
        (F.col("position") + batch_id * LINES_PER_BATCH).alias("line_id"),
        "dumped_at",
        F.col("file_line").alias("line_no"),
        F.regexp_replace("file_name", r"\.(csv|txt)(\.\w+)?$", "").alias("subset"),
        "line",
    )


def parse_tip_batch(batch_df: DataFrame) -> DataFrame:
    """Parse raw lines and return the valid tips, using `line_id` as `tip_id`.

    Batches that are already parsed are returned unchanged.
    """
    if "line" not in batch_df.columns:
        return batch_df
    return quarantine.accepted(json_dumps.parse_tips(batch_df)).withColumnRenamed(
        "line_id", "tip_id"
    )
