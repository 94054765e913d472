"""Queries that ingest raw lines and apply incremental dumps."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import ingest, refresh
from starcast.session import scratch_path
from starcast.sources import json_dumps, quarantine
from starcast.sources.tables import load_csv_inputs, load, scan, load_tip_inputs


def ingest_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing line, returning its status and, if valid, its typed fields."""
    dump = load(spark, data_dir, "business_json")
    parsed = ingest.ingest_listings(dump, scratch_path(spark, "listings")).rows
    return parsed.select("line_id", "status", *json_dumps.LISTING_FIELDS)


def ingest_tip_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tip line, returning its status and, if valid, its typed fields."""
    parsed = ingest.ingest_tips(
        load(spark, data_dir, "tip_json"), scratch_path(spark, "tips")
    ).rows
    return parsed.select("line_id", "status", *json_dumps.TIP_FIELDS, "posted_at")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in both dumps to detect schema drift before loading."""
    dumps = {
        name: load(spark, data_dir, name) for name in ("business_json", "tip_json")
    }
    return json_dumps.profile_field_types(dumps)


def scan_csv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feature line into a vector, or report its validation error."""
    lines = load(spark, data_dir, "feature_csv")
    parsed = ingest.ingest_matrix(lines, scratch_path(spark, "matrix")).rows
    return parsed.select("line_no", "subset", "status", "n_cells", "features")


def pair_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples by joining valid feature and label lines by position."""
    pairs = ingest.ingest_pairs(
        *load_csv_inputs(spark, data_dir), scratch_path(spark, "pairs")
    ).rows
    return quarantine.accepted(pairs)


def merge_business_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental dumps and return each listing with its merge action."""
    listings = scan(spark, data_dir, "businesses")
    dump = load(spark, data_dir, "business_json")
    return refresh.merge_listing_dump(
        listings, dump, scratch_path(spark, "merged-listings")
    ).rows


def refresh_attribute_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's attribute cells inserted, updated or deleted by the dumps."""
    listings = load(spark, data_dir, "businesses")
    dump = load(spark, data_dir, "business_json")
    return refresh.refresh_attribute_cells(
        listings, dump, scratch_path(spark, "cells")
    ).rows


def update_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's noun counts before and after the incremental tip dump."""
    dump = load(spark, data_dir, "tip_json")
    output_path = scratch_path(spark, "noun-counts")
    return refresh.update_noun_counts(
        *load_tip_inputs(spark, data_dir), dump, output_path
    ).rows
