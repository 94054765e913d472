"""Transform attribute arrays into long format, with one row per entry, key or cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import (
    attribute_key,
    attribute_name,
    attribute_value,
    cell_value,
    is_well_formed,
    parse_attribute_cells,
)
from starcast.operators.joins import lookup_join
from starcast.operators.numbering import with_position
from starcast.session import checkpoint


def explode_attributes(listings: DataFrame) -> DataFrame:
    """Return one row per non-null `entry`, with its index `pos`. Empty arrays produce no rows."""
    entries = listings.select("*", F.posexplode("attributes").alias("pos", "entry"))
    return entries.filter(F.col("entry").isNotNull()).drop("attributes")


def attribute_entries(listings: DataFrame) -> DataFrame:
    """Encode each attribute entry as (business_id, pos, attr_key, attr_value, kept)."""
    entry = F.col("entry")
    return explode_attributes(listings).select(
        "business_id",
        "pos",
        attribute_key(entry).alias("attr_key"),
        attribute_value(entry).alias("attr_value"),
        is_well_formed(entry).alias("kept"),
    )


def distinct_keys(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct `attr_key` values of well-formed entries, overall or per group."""
    key = attribute_key(F.col("entry")).alias("attr_key")
    keys = explode_attributes(listings).select(*group_cols, key).distinct()
    return keys.filter(~F.col("attr_key").contains(":"))


def count_attribute_names(listings: DataFrame) -> DataFrame:
    """Count total and malformed entries per attribute name as (attr_key, n_entries, n_dropped)."""
    entry = F.col("entry")
    return (
        explode_attributes(listings)
        .groupBy(attribute_name(entry).alias("attr_key"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(~is_well_formed(entry)).alias("n_dropped"),
        )
    )


def index_attribute_keys(names: DataFrame) -> DataFrame:
    """Assign a zero-based `attr_index` to distinct attribute names in code-point order."""
    indexed = with_position(names, ["attr_key"], "attr_index")
    return indexed.withColumn("attr_index", F.col("attr_index").cast("int"))


def join_attribute_index(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Join `attr_index` onto entries. Malformed entries have no matching key and are dropped."""
    return lookup_join(entries, index.select("attr_key", "attr_index"), "attr_key")


def attribute_cells(listings: DataFrame) -> DataFrame:
    """Sum attribute values per business and key, returning (business_id, attr_key, value).

    This is the attribute matrix in long format, which scales to any number of keys.
    """
    return listings.select("business_id", F.inline(parse_attribute_cells("attributes")))


def diff_attribute_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed cells as (business_id, attr_key, old_value, new_value, change)."""
    before = F.col("old_value")
    after = F.col("new_value")
    change = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.withColumnRenamed("value", "old_value")
        .join(
            new.withColumnRenamed("value", "new_value"),
            ["business_id", "attr_key"],
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("change", change)
    )


def attribute_value_profile(listings: DataFrame) -> DataFrame:
    """Return the encoded value and frequency of each distinct well-formed entry."""
    entry = F.col("entry")
    # Append each array's distinct entries to count occurrences and businesses in a single pass.
    combined_entries = F.concat("attributes", F.array_distinct("attributes"))
    is_occurrence = F.col("pos") < F.col("length")
    counts = checkpoint(
        listings.select("attributes", F.size("attributes").alias("length"))
        .select("length", F.posexplode(combined_entries).alias("pos", "entry"))
        .filter(is_well_formed(entry))
        .groupBy("entry")
        .agg(
            attribute_key(entry).alias("attr_key"),
            cell_value(entry).alias("attr_value"),
            F.count_if(is_occurrence).alias("n_entries"),
            F.count_if(~is_occurrence).alias("n_businesses"),
        )
    )
    totals = counts.groupBy("attr_key").agg(F.sum("n_entries").alias("n_of_key"))
    share = (F.col("n_entries") / F.col("n_of_key")).alias("share_of_key")
    return lookup_join(counts, totals, "attr_key").select(*counts.columns, share)
