"""Read, parse and profile listing and tip dumps in JSON Lines format."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import json_lines
from starcast.functions.evaluation import with_pushdown_barrier
from starcast.session import checkpoint
from starcast.sources.file_positions import assign_line_numbers, with_split_metadata
from starcast.sources.quarantine import STATUS_OK, is_accepted

LISTING_FIELDS = {
    "business_id": "string",
    "state": "string",
    "categories": "array<string>",
    "attributes": "array<string>",
    "stars": "double",
}
TIP_FIELDS = {"business_id": "string", "text": "string"}


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read trusted JSON Lines files. If no schema is given, inferring one takes an extra pass.

    Any malformed line fails the read; use `read_dump` and a parser for dirty data.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def with_file_metadata(scan: DataFrame) -> DataFrame:
    """Return a raw text scan as `line`, `dumped_at` (file modification time) and split metadata."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return with_split_metadata(
        scan.select(modified_at.alias("dumped_at"), F.col("value").alias("line"))
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines as raw (line_id, dumped_at, line) rows, with `file_name` and `file_line`."""
    lines = assign_line_numbers(with_file_metadata(spark.read.text(path)))
    return lines.withColumnRenamed("position", "line_id")


def _with_record(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "record", with_pushdown_barrier(json_lines.parse_object(F.col("line")))
    )


def _parse(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    record = F.col("record")
    types_match = reduce(
        and_,
        (json_lines.field_matches_type(record, *field) for field in fields.items()),
    )
    status = (
        F.when(json_lines.is_blank(F.col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(~types_match, "wrong_type")
        .when(json_lines.field_value(record, "business_id", "string") != "", STATUS_OK)
        .otherwise("no_id")
    )
    values = {
        name: F.when(is_accepted(), json_lines.field_value(record, name, column_type))
        for name, column_type in fields.items()
    }
    return (
        _with_record(lines)
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(values)
    )


def parse_listings(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding `status` and the listing fields.

    The status is the first of `blank`, `malformed`, `wrong_type`, `no_id` and `ok` that applies.
    Fields are null unless the status is `ok`.
    """
    return _parse(lines, LISTING_FIELDS).drop("record")


def parse_tips(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding `status` and the tip fields. See `parse_listings` for the statuses.

    An unparseable timestamp becomes null and does not cause the tip to be rejected.
    """
    raw_posted_at = json_lines.field_value(F.col("record"), "posted_at", "string")
    posted_at = F.when(is_accepted(), json_lines.parse_timestamp(raw_posted_at))
    return _parse(lines, TIP_FIELDS).withColumn("posted_at", posted_at).drop("record")


def profile_field_types(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Count the JSON types of each top-level field, returning (source, field, json_type, ...).

    `share` is relative to the number of lines in the source that are JSON objects. Use this to
    detect schema drift, such as new fields or changed types, before loading.
    """
    lines = reduce(
        DataFrame.union,
        (
            df.select(F.lit(source).alias("source"), "line")
            for source, df in dumps.items()
        ),
    )
    fields = F.posexplode_outer(F.col("record").cast("map<string,variant>"))
    objects = _with_record(lines).filter(F.col("record").isNotNull())
    # Count each object once, using its first field or the null row produced by an empty object.
    counts = checkpoint(
        objects.select("source", fields.alias("pos", "field", "value"))
        .groupBy(
            "source", "field", json_lines.json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_first"),
        )
    )
    totals = counts.groupBy("source").agg(F.sum("n_first").alias("n_objects"))
    share = (F.col("n_lines") / F.col("n_objects")).alias("share")
    return (
        counts.filter(F.col("field").isNotNull())
        .join(totals, "source")
        .select("source", "field", "json_type", "n_lines", share)
    )
