"""Read job inputs from paths containing either Parquet tables or raw text files."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.listings import latest_listings
from starcast.session import checkpoint
from starcast.sources import csv_matrix, files, json_dumps, quarantine, tables

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema of standard table `name`, repartitioning it if needed."""
    return tables.repartition_small_table(tables.read_parquet(spark, path, name))


def _filter_valid_lines(parsed: DataFrame, path: str) -> DataFrame:
    parsed = checkpoint(parsed.drop("line"))
    counts = quarantine.summarize_line_statuses(parsed)
    if counts["n_left_out"] and quarantine.STATUS_OK not in counts["lines"]:
        raise ValueError(
            f"{path} is no Parquet and has no good JSON line: {counts['lines']}"
        )
    if counts["n_left_out"]:
        logger.warning("leaving out bad lines of %s: %s", path, counts)
    return quarantine.accepted(parsed)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from Parquet or JSON Lines. For JSON, keep the latest valid row per business."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "businesses")
    lines = _filter_valid_lines(
        json_dumps.parse_listings(json_dumps.read_dump(spark, path)), path
    )
    return latest_listings(lines).select(*json_dumps.LISTING_FIELDS)


def read_tips(spark: SparkSession, path: str) -> DataFrame:
    """Read tips from Parquet or JSON Lines. JSON tips have no key, so `tip_id` is the line number."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "tips")
    lines = _filter_valid_lines(
        json_dumps.parse_tips(json_dumps.read_dump(spark, path)), path
    )
    return lines.select(
        F.col("line_id").alias("tip_id"), "business_id", "text", "posted_at"
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON lines from a Parquet table of lines or from text files."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "business_json")
    return json_dumps.read_dump(spark, path)


def read_csv_lines(
    spark: SparkSession,
    paths_by_subset: Mapping[str, Sequence[str]],
    keyed: bool = False,
) -> DataFrame:
    """Read each subset's raw CSV lines, numbered consecutively across its paths in the given order.

    Parquet inputs keep their own `subset` and `line_no` values.
    """
    dfs, key_type = [], "string" if keyed else None
    for subset, paths in paths_by_subset.items():
        parquet_paths = [path for path in paths if files.is_parquet(spark, path)]
        dfs += [read_table(spark, path, "feature_csv") for path in parquet_paths]
        if csv_paths := [path for path in paths if path not in parquet_paths]:
            dfs.append(csv_matrix.read_csv_lines(spark, csv_paths, subset, key_type))
    return reduce(DataFrame.union, dfs)
