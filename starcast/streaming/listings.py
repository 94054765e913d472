"""Streaming jobs that upsert and score incoming listing dumps."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED, STATE
from starcast.jobs.run import RunFolder
from starcast.models.encoder import EncodingSettings
from starcast.models.forest import ForestParams
from starcast.models.layout import AttributeLayout
from starcast.models.rating_model import RatingModel
from starcast.operators.listings import filter_business, has_lists, latest_listings
from starcast.session import cached
from starcast.sources import json_dumps, quarantine
from starcast.sources.merge_table import MergeTable
from starcast.sources.outputs import read_or_empty
from starcast.streaming.job import StreamJob, append_batch

CURRENT_LISTINGS_SCHEMA = (
    "business_id string, line_id bigint, dumped_at timestamp_ntz, "
    "state string, stars double, attr_vec array<double>"
)
RATED_LINES_SCHEMA = (
    "line_id bigint, business_id string, stars double, prediction double"
)


def _listing_table(spark: SparkSession, output: str) -> MergeTable:
    path = f"{output}/listings"
    return MergeTable(
        spark, path, CURRENT_LISTINGS_SCHEMA, ["business_id"], latest_listings
    )


def read_current_listings(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest record for each business processed by `upsert_listings`."""
    return _listing_table(spark, output).read()


def upsert_listings(
    arriving_listing_lines: DataFrame,
    listings: DataFrame,
    output: str,
    state: str | None = STATE,
) -> StreamJob:
    """Upsert the latest attribute vector for each business, ignoring stale late-arriving records.

    The attribute layout is fitted on the stored listings for `state` on the first run, then reused.
    """
    spark = listings.sparkSession
    layout = RunFolder(spark, output, state=state).model(
        "layout.json",
        lambda: AttributeLayout.fit(filter_business(listings, state)),
        AttributeLayout.load,
    )
    table = _listing_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(json_dumps.parse_listings(batch_df)) as parsed_df:
            rejected_df = quarantine.quarantined(parsed_df, "line_id")
            append_batch(
                spark, f"{output}/quarantine", batch_id, rejected_df.write.parquet
            )
            latest_df = layout.transform(
                latest_listings(quarantine.accepted(parsed_df))
            )
            attr_vec = F.when(has_lists(), F.col("attr_vec"))
            table.add(latest_df.withColumn("attr_vec", attr_vec), batch_id)

    return StreamJob(
        arriving_listing_lines, output, process_batch, read_current_listings
    )


def read_listing_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Return the predictions written by `rate_listings`."""
    return read_or_empty(spark, f"{output}/predictions", RATED_LINES_SCHEMA)


def rate_listings(
    arriving_listing_lines: DataFrame,
    listings: DataFrame,
    output: str,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    shape: ForestParams = ForestParams(),
) -> StreamJob:
    """Append a predicted rating for each incoming listing.

    The model is trained on the stored listings on the first run and is never updated by the stream.
    Records that are invalid or lack a list are skipped; `upsert_listings` quarantines invalid ones.
    """
    spark = listings.sparkSession
    run = RunFolder(spark, output, seed=seed, **asdict(encoding), **asdict(shape))
    fit_model = partial(
        RatingModel.fit, filter_business(listings), seed, encoding, shape
    )
    model = run.model("model", fit_model, RatingModel.load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_business(
            quarantine.accepted(json_dumps.parse_listings(batch_df))
        )
        scored_df = model.predict(valid_df, "line_id")
        predictions_df = scored_df.select(
            "line_id", "business_id", "stars", "prediction"
        )
        append_batch(
            spark, f"{output}/predictions", batch_id, predictions_df.write.parquet
        )

    return StreamJob(
        arriving_listing_lines, output, process_batch, read_listing_ratings
    )
