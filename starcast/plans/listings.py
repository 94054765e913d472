"""Queries over listings and their attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import STATE
from starcast.functions import attributes as entry_functions
from starcast.jobs import attributes as attribute_jobs
from starcast.models.layout import AttributeLayout
from starcast.operators import attributes, listings
from starcast.operators.tips import tips_in_state
from starcast.session import scratch_path
from starcast.sources.tables import load, scan

PREVIEW_BUSINESSES = 10
PREVIEW_TIPS = 100


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per state to help choose which state to model."""
    return listings.count_by_state(scan(spark, data_dir, "businesses"))


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with the most businesses."""
    return listings.top_state(scan(spark, data_dir, "businesses"))


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-state drop-off at each filtering stage from listings to training examples."""
    businesses = scan(spark, data_dir, "businesses")
    tips = scan(spark, data_dir, "tips")
    return listings.listing_funnel(businesses, tips)


def project_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns used by the models."""
    return listings.project_business(scan(spark, data_dir, "businesses"))


def filter_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's listings that have both a category and an attribute list."""
    return listings.filter_business(load(spark, data_dir, "businesses"), STATE)


def business_ids_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of all businesses in the default state."""
    return listings.business_ids_in_state(scan(spark, data_dir, "businesses"), STATE)


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's first ten listings by ID, with all columns."""
    state_listings = listings.filter_by_state(
        scan(spark, data_dir, "businesses"), STATE
    )
    return listings.limit_rows(state_listings, PREVIEW_BUSINESSES, "business_id")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the default state: 10 businesses and 100 tips."""
    tips = tips_in_state(
        scan(spark, data_dir, "tips"), scan(spark, data_dir, "businesses"), STATE
    )
    first_tips = listings.limit_rows(tips, PREVIEW_TIPS, "tip_id").select(
        F.lit("tip").alias("kind"), "place", "business_id", "tip_id", "text"
    )
    first_businesses = limit_rows(spark, data_dir).select(
        F.lit("business").alias("kind"), "place", "business_id"
    )
    return first_businesses.unionByName(first_tips, allowMissingColumns=True)


def explode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the default state's raw attributes into one row per entry."""
    entries = attributes.explode_attributes(filter_business(spark, data_dir))
    return entries.select("business_id", "stars", "pos", "entry")


def attribute_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute entry with its name in the attribute dictionary."""
    name = entry_functions.attribute_name(F.col("entry"))
    return explode_attributes(spark, data_dir).drop("stars").withColumn("name", name)


def split_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each attribute entry into its key and value parts."""
    return explode_attributes(spark, data_dir).select(
        "business_id",
        "pos",
        entry_functions.attribute_key(F.col("entry")).alias("attr_key"),
        entry_functions.attribute_parts(F.col("entry")).alias("parts"),
    )


def encode_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute entry with its numeric encoding."""
    value = entry_functions.attribute_value(F.col("entry"))
    return (
        explode_attributes(spark, data_dir)
        .drop("stars")
        .withColumn("attr_value", value)
    )


def attribute_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's key, its encoded value and whether it is included in the features."""
    return attributes.attribute_entries(filter_business(spark, data_dir))


def distinct_attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct attribute names in the default state."""
    return attributes.count_attribute_names(filter_business(spark, data_dir)).select(
        "attr_key"
    )


def index_attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the default state's attribute names in code-point order."""
    return attributes.index_attribute_keys(distinct_attribute_keys(spark, data_dir))


def join_attribute_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed entries as (business_id, attr_index, attr_value)."""
    joined = attributes.join_attribute_index(
        attribute_entries(spark, data_dir), index_attribute_keys(spark, data_dir)
    )
    return joined.select("business_id", "attr_index", "attr_value")


def attribute_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key for each slot of the default state's attribute vector."""
    return AttributeLayout.fit(filter_business(spark, data_dir)).slots(spark)


def attribute_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute name with its index, slot and number of dropped entries."""
    return attribute_jobs.build_attribute_dictionary(
        load(spark, data_dir, "businesses"), scratch_path(spark, "layout")
    ).rows


def attribute_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and attribute vector for each business in the default state."""
    state_listings = filter_business(spark, data_dir)
    return AttributeLayout.fit(state_listings).matrix(state_listings)


def attribute_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute matrix in wide format, with one column per key."""
    state_listings = filter_business(spark, data_dir)
    layout = AttributeLayout.fit(state_listings)
    return layout.widen(layout.matrix(state_listings))


def assemble_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build attribute vectors for businesses in all states using a shared layout."""
    valid_listings = listings.filter_business(load(spark, data_dir, "businesses"))
    return AttributeLayout.fit(valid_listings).matrix(valid_listings)


def attribute_matrix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one attribute matrix per state, each with its own layout and output directory."""
    return attribute_jobs.build_state_matrices(
        load(spark, data_dir, "businesses"), scratch_path(spark, "state-matrices")
    ).rows


def attribute_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and encoded attribute values across all states to find unexpected encodings."""
    return attributes.attribute_value_profile(load(spark, data_dir, "businesses"))
