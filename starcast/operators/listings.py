"""Filter, count and deduplicate business listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import has_well_formed_entry
from starcast.functions.numeric import is_finite


def filter_by_state(listings: DataFrame, state: str | None) -> DataFrame:
    """Return listings that match `state` exactly, or all listings if it is None."""
    return listings if state is None else listings.filter(F.col("state") == state)


def exclude_state(listings: DataFrame, state: str) -> DataFrame:
    """Return listings outside `state`, including those with a null state."""
    return listings.filter(~F.col("state").eqNullSafe(state))


def business_ids_in_state(listings: DataFrame, state: str | None) -> DataFrame:
    """Return the business IDs in `state`, without filtering on any other column."""
    return filter_by_state(listings, state).select("business_id")


def has_lists() -> Column:
    """Return a predicate that is true when `categories` and `attributes` are both non-null."""
    return F.col("categories").isNotNull() & F.col("attributes").isNotNull()


def distinct_categories() -> Column:
    """Return the `categories` array with nulls and duplicates removed."""
    return F.array_distinct(F.array_compact("categories"))


def filter_business(listings: DataFrame, state: str | None = None) -> DataFrame:
    """Return encodable listings, whose categories and attributes are non-null but may be empty."""
    return filter_by_state(listings, state).filter(has_lists())


def project_business(listings: DataFrame) -> DataFrame:
    """Select the columns needed to build a model."""
    return listings.select("business_id", "categories", "attributes", "stars")


def filter_with_valid_attributes(listings: DataFrame) -> DataFrame:
    """Return listings with at least one well-formed attribute entry."""
    return listings.filter(has_well_formed_entry("attributes"))


def filter_rated(listings: DataFrame) -> DataFrame:
    """Return listings with a finite rating."""
    return listings.filter(is_finite("stars"))


def unrated(listings: DataFrame) -> DataFrame:
    """Return listings with a null or non-finite rating."""
    return listings.filter(~is_finite("stars").eqNullSafe(True))


def labeled_examples(listings: DataFrame) -> DataFrame:
    """Return listings usable for training, with `stars` renamed to `label`."""
    return filter_with_valid_attributes(filter_rated(listings)).withColumnRenamed(
        "stars", "label"
    )


def count_by_state(listings: DataFrame) -> DataFrame:
    """Count listings per state as (state, n). Null and the empty string are separate groups."""
    return listings.groupBy("state").agg(F.count("*").alias("n"))


def top_state(listings: DataFrame) -> DataFrame:
    """Return the state with the most businesses, breaking ties in code-point order."""
    return (
        count_by_state(listings)
        .orderBy(F.desc("n"), F.asc_nulls_last("state"))
        .limit(1)
    )


def limit_rows(df: DataFrame, count: int, key: str) -> DataFrame:
    """Return the first `count` rows ordered by `key`, with a one-based row number in `place`."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(key, F.struct("*").alias("row")))
    )["row"]
    numbered = (
        df.orderBy(key)
        .limit(count)
        .select(F.posexplode(sorted_rows).alias("pos", "row"))
    )
    return numbered.select("row.*", (F.col("pos") + 1).alias("place"))


def listing_funnel(listings: DataFrame, tips: DataFrame) -> DataFrame:
    """Count the listings remaining after each training data filter, per state."""
    ids_with_tips = (
        tips.filter(F.col("text").isNotNull()).select("business_id").distinct()
    )
    stage = (
        F.when(~has_lists(), 0)
        .when(~has_well_formed_entry("attributes").eqNullSafe(True), 1)
        .when(~is_finite("stars").eqNullSafe(True), 2)
        .otherwise(3)
    )
    stage_col = F.col("stage")
    return (
        listings.select("business_id", "state", stage.alias("stage"))
        .join(ids_with_tips.withColumn("has_tips", F.lit(True)), "business_id", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_businesses"),
            F.count_if(stage_col >= 1).alias("n_with_lists"),
            F.count_if(stage_col >= 2).alias("n_with_entries"),
            F.count_if(stage_col == 3).alias("n_examples"),
            F.count_if((stage_col == 3) & F.col("has_tips")).alias(
                "n_examples_with_tips"
            ),
        )
    )


def latest_listings(versions: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest version of each business by `dumped_at`, then highest `line_id`.

    Nulls sort earliest. Columns named in `totals` are aggregated over all versions instead. Partial
    aggregation runs before the shuffle, so businesses with many versions do not cause skew.
    """
    fields = [name for name in versions.columns if name not in ("business_id", *totals)]
    latest = F.max_by(F.struct(*fields), F.struct("dumped_at", "line_id")).alias(
        "newest"
    )
    extra_aggs = (expr.alias(name) for name, expr in totals.items())
    deduplicated = versions.groupBy("business_id").agg(latest, *extra_aggs)
    return deduplicated.select("business_id", "newest.*", *totals)
