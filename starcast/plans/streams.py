"""Queries that stream a table and return the sink contents once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starcast.session import scratch_path
from starcast.sources.tables import (
    load,
    read_repartitioned_stream,
    scan,
    read_table_stream,
    table_path,
    load_tip_inputs,
)
from starcast.streaming import errors, listings, scoring, tips, vocabularies


def stream_tip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed tip lines into typed rows enriched with each business's state."""
    tip_stream = read_repartitioned_stream(spark, data_dir, "tip_json")
    businesses_df = scan(spark, data_dir, "businesses")
    job = tips.ingest_tips(tip_stream, businesses_df, scratch_path(spark, "tip-stream"))
    return job.catch_up().drop("posted_at")


def stream_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the state's noun counts from the tip stream."""
    return tips.count_nouns(
        read_repartitioned_stream(spark, data_dir, "tips"),
        scan(spark, data_dir, "businesses"),
        scan(spark, data_dir, "lexicon"),
        scratch_path(spark, "noun-stream"),
    ).catch_up()


def stream_monthly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tips per business and month, handling late and duplicate events."""
    tip_stream = read_table_stream(spark, data_dir, "tips")
    return tips.count_monthly_tips(
        tip_stream, scratch_path(spark, "monthly-stream")
    ).catch_up()


def stream_tip_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's tip embedding without retraining."""
    tip_stream = read_repartitioned_stream(spark, data_dir, "tip_json")
    output_path = scratch_path(spark, "vector-stream")
    return tips.update_tip_vectors(
        tip_stream, *load_tip_inputs(spark, data_dir), output_path
    ).catch_up()


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest attribute vector for each streamed business, using a fixed layout."""
    listing_stream = read_repartitioned_stream(spark, data_dir, "business_json")
    businesses_df = load(spark, data_dir, "businesses")
    job = listings.upsert_listings(
        listing_stream, businesses_df, scratch_path(spark, "listing-stream")
    )
    return job.catch_up().drop("dumped_at")


def stream_listing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each streamed listing with a model trained on the stored listings."""
    listing_stream = read_repartitioned_stream(spark, data_dir, "business_json")
    businesses_df = load(spark, data_dir, "businesses")
    return listings.rate_listings(
        listing_stream, businesses_df, scratch_path(spark, "rating-stream")
    ).catch_up()


def stream_mlp_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed feature line with the saved network."""
    feature_stream = read_repartitioned_stream(spark, data_dir, "feature_csv")
    model_path = table_path(data_dir, "network_weights")
    return scoring.score_feature_lines(
        feature_stream, model_path, scratch_path(spark, "score-stream")
    ).catch_up()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved network's predictions to a separate label stream and add per-subset RMSE."""
    input_streams = read_repartitioned_stream(
        spark, data_dir, "feature_csv"
    ), read_table_stream(spark, data_dir, "label_csv")
    model_path = table_path(data_dir, "network_weights")
    output_path = scratch_path(spark, "error-stream")
    return errors.track_prediction_error(
        *input_streams, model_path, output_path
    ).catch_up()


def stream_state_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain noun counts per state, handling late-arriving and relocated businesses."""
    input_streams = (
        read_repartitioned_stream(spark, data_dir, name)
        for name in ("business_json", "tip_json")
    )
    static_inputs = load_tip_inputs(spark, data_dir)
    output_path = scratch_path(spark, "vocabulary-stream")
    return vocabularies.follow_vocabularies(
        *input_streams, *static_inputs, output_path
    ).catch_up()
