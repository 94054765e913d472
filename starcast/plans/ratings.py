"""Descriptive queries on the factors associated with high ratings. No model is trained."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings, strategies
from starcast.sources.tables import load, scan, load_tip_inputs


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by state and business category."""
    return ratings.category_ratings(scan(spark, data_dir, "businesses"))


def attribute_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of businesses with and without each attribute, per category."""
    return ratings.attribute_rating_lift(load(spark, data_dir, "businesses"))


def noun_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of the businesses whose tips mention each noun."""
    return ratings.noun_ratings(*load_tip_inputs(spark, data_dir))


def frequent_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of categories and attributes with their mean ratings."""
    return strategies.frequent_strategies(load(spark, data_dir, "businesses"))
