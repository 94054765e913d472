"""Aggregate business ratings by category, attribute and nouns mentioned in tips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import is_well_formed, repeat_keys_by_value
from starcast.functions.evaluation import with_pushdown_barrier
from starcast.operators.joins import lookup_join
from starcast.operators.listings import (
    distinct_categories,
    filter_business,
    filter_rated,
)
from starcast.operators.nouns import count_nouns_by_group


def category_ratings(listings: DataFrame) -> DataFrame:
    """Compute the mean rating per state and category, along with the overall state mean."""
    rated_listings = filter_rated(listings)
    by_category = (
        rated_listings.select(
            "state", "stars", F.explode(distinct_categories()).alias("category")
        )
        .groupBy("state", "category")
        .agg(F.count("*").alias("n"), F.avg("stars").alias("mean_stars"))
    )
    by_state = rated_listings.groupBy(F.col("state").alias("of_state")).agg(
        F.avg("stars").alias("state_mean")
    )
    return by_category.join(
        by_state, F.col("state").eqNullSafe(F.col("of_state"))
    ).drop("of_state")


def attribute_rating_lift(listings: DataFrame) -> DataFrame:
    """Compare the mean ratings of businesses with and without each attribute, per category.

    Only businesses that offer an attribute are aggregated directly. Statistics for the rest are
    derived by subtracting from the category totals.
    """
    rated_listings = filter_rated(filter_business(listings))
    offered_attrs = with_pushdown_barrier(
        F.filter(F.array_distinct(repeat_keys_by_value("attributes")), is_well_formed)
    )
    category = F.explode(distinct_categories()).alias("category")
    attribute_totals = (
        rated_listings.withColumn("offers", offered_attrs)
        .select("stars", "offers", category)
        .select("stars", "category", F.explode("offers").alias("attr_key"))
        .groupBy("category", "attr_key")
        .agg(F.count("*").alias("n_with"), F.sum("stars").alias("stars_with"))
    )
    category_totals = (
        rated_listings.select("stars", category)
        .groupBy("category")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    )
    n_without = F.col("n") - F.col("n_with")
    return attribute_totals.join(category_totals, "category").select(
        "category",
        "attr_key",
        "n_with",
        (F.col("stars_with") / F.col("n_with")).alias("mean_with"),
        n_without.alias("n_without"),
        F.try_divide(F.col("stars") - F.col("stars_with"), n_without).alias(
            "mean_without"
        ),
    )


def noun_ratings(listings: DataFrame, tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each noun's mean rating over the distinct businesses whose tips mention it."""
    rated_tips = lookup_join(
        tips, filter_rated(listings).select("business_id", "stars"), "business_id"
    )
    return (
        count_nouns_by_group(rated_tips, lexicon, "business_id", "stars")
        .groupBy("token")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_businesses"),
            F.avg("stars").alias("mean_stars"),
        )
    )
