"""Queries that fit random forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import EXAMPLE_WIDTH, STATE
from starcast.jobs import forest, studies, tip_ratings, tuning
from starcast.models.rating_model import RatingModel
from starcast.operators.examples import filter_usable_examples
from starcast.operators.splits import is_test
from starcast.plans.features import combined_features
from starcast.plans.ingest import merge_business_dump
from starcast.plans.listings import filter_business
from starcast.session import checkpoint, scratch_path
from starcast.sources import json_dumps, quarantine
from starcast.sources.tables import load, scan, load_tip_inputs


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored examples split 70/30, with a forest's test predictions and error."""
    rated_examples = scan(spark, data_dir, "rated_examples")
    return forest.run_forest_regression(
        rated_examples, scratch_path(spark, "forest-regression")
    ).rows


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction and the label for each test example."""
    test_examples = forest_regression(spark, data_dir).filter(is_test())
    return test_examples.select("example_id", "prediction", "label")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the stored examples and return one row per tree node."""
    rated_examples = scan(spark, data_dir, "rated_examples")
    return forest.describe_forest(rated_examples, scratch_path(spark, "forest")).rows


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted tree's node count, depth and root split feature."""
    return (
        forest_nodes(spark, data_dir)
        .groupBy("tree_id")
        .agg(
            F.count("*").alias("n_nodes"),
            F.max("depth").alias("depth"),
            F.min_by("slot", "depth").alias("root_slot"),
        )
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-fold cross-validation errors for depths 2, 5 and 8, flagging the best."""
    usable_examples = filter_usable_examples(
        scan(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )
    return studies.cross_validate_depth(usable_examples, "example_id")


def listings_to_forest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on listings from all states and return its test predictions."""
    listings = load(spark, data_dir, "businesses")
    return forest.listings_to_forest_ratings(
        listings, scratch_path(spark, "forest-ratings")
    ).rows


def forest_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per state with at least 30 examples and return the test predictions."""
    listings = load(spark, data_dir, "businesses")
    return forest.train_forest_by_state(
        listings, scratch_path(spark, "state-forests")
    ).rows


def score_unrated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each unrated business."""
    listings = load(spark, data_dir, "businesses")
    return forest.score_unrated_businesses(
        listings, scratch_path(spark, "unrated")
    ).rows


def forest_across_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the default state's forest generalizes to each of the other states."""
    return studies.evaluate_forest_across_states(
        load(spark, data_dir, "businesses"), STATE
    )


def forest_with_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions with and without the tip embedding to measure its contribution."""
    return studies.evaluate_tip_features(combined_features(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attribute and category feature importances for the default state's forest."""
    return RatingModel.fit(filter_business(spark, data_dir)).feature_importance(spark)


def rank_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new-business strategies for the default state by its forest's predicted rating."""
    return RatingModel.fit(filter_business(spark, data_dir)).rank_strategies()


def score_dumps_with_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new and updated businesses with a saved model trained on listings and tips."""
    output_path, (listings, tips, lexicon) = scratch_path(
        spark, "ratings"
    ), load_tip_inputs(spark, data_dir)
    tip_ratings.train_with_tips(listings, tips, lexicon, f"{output_path}/model")
    changed_listings = checkpoint(
        merge_business_dump(spark, data_dir).filter(F.col("action") != "kept")
    )
    new_tips = quarantine.accepted(
        json_dumps.parse_tips(load(spark, data_dir, "tip_json"))
    )
    all_tips = tips.unionByName(new_tips, allowMissingColumns=True)
    scores = tip_ratings.score_with_tips(
        changed_listings, all_tips, f"{output_path}/model", f"{output_path}/scores"
    ).rows
    return scores.select(
        "business_id",
        "action",
        "stars",
        "attr_vec",
        "n_tokens",
        "tip_vec",
        "prediction",
    )


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the embedding size, attribute encoding and tree depth.

    Returns each trial's validation error and the best model's test error.
    """
    listings = load(spark, data_dir, "businesses")
    trials = tuning.tune_rating_model(listings, scratch_path(spark, "tuned-model")).rows
    no_is_false = F.array_contains("false_markers", tuning.NO_MARKER)
    flagged_trials = trials.withColumn("false_markers", no_is_false).drop("trees")
    return flagged_trials.withColumnRenamed("false_markers", "no_is_false")
