"""Maintain per-state noun vocabularies as listings arrive late or businesses relocate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.listings import latest_listings
from starcast.operators.nouns import count_nouns_by_group
from starcast.session import checkpoint
from starcast.sources import json_dumps, quarantine
from starcast.sources.merge_table import MergeTable, aggregate_by
from starcast.streaming.job import (
    StreamJob,
    append_batch,
    multiplex_streams,
    demultiplex_batch,
)

BUSINESS_STATES_SCHEMA = (
    "business_id string, state string, dumped_at timestamp_ntz, line_id bigint"
)
NOUN_COUNTS_SCHEMA = "business_id string, token string, n bigint"


def _vocabulary_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "state string, token string, n bigint, n_businesses bigint"
    keys = ["state", "token"]
    merge = aggregate_by(keys, n=F.sum("n"), n_businesses=F.sum("n_businesses"))
    return MergeTable(spark, f"{output}/vocabularies", schema, keys, merge)


def read_state_vocabularies(spark: SparkSession, output: str) -> DataFrame:
    """Return the running counts from `follow_vocabularies` as (state, token, n, n_businesses)."""
    return _vocabulary_table(spark, output).read().filter(F.col("n") > 0)


def _noun_count_deltas(
    nouns_df: DataFrame, states_df: DataFrame, sign: int = 1
) -> DataFrame:
    """Return each listed business's noun counts as deltas for its state; `sign=-1` negates them."""
    return lookup_join(
        nouns_df, states_df.select("business_id", "state"), "business_id"
    ).select(
        "state",
        "token",
        (F.col("n") * sign).alias("n"),
        F.lit(sign).alias("n_businesses"),
    )


def follow_vocabularies(
    arriving_listing_lines: DataFrame,
    arriving_tip_lines: DataFrame,
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame,
    output: str,
) -> StreamJob:
    """Count the nouns in all tips by each business's current state as listings and tips arrive.

    Counts are also stored per business, including unlisted ones. Each batch retracts the affected
    businesses' counts from their old states and adds them to the new ones without rereading tips.
    """
    spark = listings.sparkSession
    keys = ["business_id", "token"]
    vocab_table = _vocabulary_table(spark, output)
    state_table = MergeTable(
        spark,
        f"{output}/states",
        BUSINESS_STATES_SCHEMA,
        ["business_id"],
        latest_listings,
    )
    noun_table = MergeTable(
        spark,
        f"{output}/nouns",
        NOUN_COUNTS_SCHEMA,
        keys,
        aggregate_by(keys, n=F.sum("n")),
    )
    if not vocab_table.exists():
        state_table.replace(
            listings.withColumns({"dumped_at": F.lit(None), "line_id": F.lit(None)})
        )
        noun_table.replace(count_nouns_by_group(tips, lexicon, "business_id"))
        vocab_table.replace(
            vocab_table.merge(_noun_count_deltas(noun_table.read(), state_table.read()))
        )

    def parse_and_quarantine(
        batch_df: DataFrame, batch_id: int, source: str, parse
    ) -> DataFrame:
        parsed_df = checkpoint(parse(demultiplex_batch(batch_df, batch_id, source)))
        rejected_df = quarantine.quarantined(parsed_df, "line_id")
        append_batch(
            spark,
            f"{output}/quarantine/source={source}",
            batch_id,
            rejected_df.write.parquet,
        )
        return quarantine.accepted(parsed_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_listings_df = parse_and_quarantine(
            batch_df, batch_id, "listings", json_dumps.parse_listings
        )
        new_states_df = latest_listings(
            new_listings_df.select("business_id", "state", "dumped_at", "line_id")
        )
        new_tips_df = parse_and_quarantine(
            batch_df, batch_id, "tips", json_dumps.parse_tips
        )
        new_nouns_df = checkpoint(
            count_nouns_by_group(new_tips_df, lexicon, "business_id")
        )
        ids_df = new_listings_df.select("business_id").union(
            new_nouns_df.select("business_id")
        )
        affected_ids_df = checkpoint(ids_df.distinct())

        old_states_df, old_nouns_df = (
            checkpoint(table.rows_for(affected_ids_df))
            for table in (state_table, noun_table)
        )
        retractions_df = _noun_count_deltas(old_nouns_df, old_states_df, sign=-1)
        additions_df = _noun_count_deltas(
            noun_table.merge(old_nouns_df.union(new_nouns_df)),
            latest_listings(old_states_df.union(new_states_df)),
        )
        # The delta is derived from the noun and state tables, so write it before updating them.
        delta_df = vocab_table.merge(additions_df.union(retractions_df)).filter(
            "n != 0 OR n_businesses != 0"
        )
        vocab_table.add(delta_df, batch_id)
        noun_table.add(new_nouns_df, batch_id)
        state_table.add(new_states_df, batch_id)

    multiplexed_df = multiplex_streams(
        listings=arriving_listing_lines, tips=arriving_tip_lines
    )
    return StreamJob(multiplexed_df, output, process_batch, read_state_vocabularies)
