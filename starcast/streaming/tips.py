"""Streaming jobs that ingest, aggregate and embed incoming tips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED, STATE, TIP_WIDTH
from starcast.functions.numeric import divide_vector, sum_vectors
from starcast.jobs.run import RunFolder, pin_settings, read_pinned_settings
from starcast.models import tip_vectors
from starcast.models.embedding import Embedding
from starcast.operators.joins import lookup_join
from starcast.operators.nouns import noun_counts
from starcast.operators.tips import build_state_lookup, tips_in_state
from starcast.sources import arrivals, json_dumps, quarantine
from starcast.sources.merge_table import MergeTable, aggregate_by
from starcast.sources.outputs import read_or_empty
from starcast.sources.seen_log import DeduplicationLog
from starcast.streaming.job import StreamJob, append_batch

INGESTED_TIPS_SCHEMA = (
    "line_id bigint, business_id string, text string, posted_at timestamp_ntz, "
    "is_listed boolean, state string, status string"
)
SEEN_TIPS_SCHEMA = (
    "tip_id bigint, business_id string, month_start date, has_text boolean"
)


def read_ingested_tips(spark: SparkSession, output: str) -> DataFrame:
    """Return the valid tips written by `ingest_tips`."""
    return quarantine.accepted(
        read_or_empty(spark, f"{output}/tips", INGESTED_TIPS_SCHEMA)
    )


def ingest_tips(
    arriving_tip_lines: DataFrame, listings: DataFrame, output: str
) -> StreamJob:
    """Append incoming tips, enriched with their business's state, and quarantine invalid lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = json_dumps.parse_tips(batch_df)
        states_df = build_state_lookup(parsed_df, listings).withColumn(
            "is_listed", F.lit(True)
        )
        tips_df = lookup_join(parsed_df, states_df, "business_id", "left")
        write = partial(
            quarantine.write_with_quarantine, tips_df.fillna({"is_listed": False})
        )
        append_batch(batch_df.sparkSession, f"{output}/tips", batch_id, write)

    return StreamJob(arriving_tip_lines, output, process_batch, read_ingested_tips)


def _noun_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "token string, n bigint, first_tip_id bigint"
    merge = aggregate_by(["token"], n=F.sum("n"), first_tip_id=F.min("first_tip_id"))
    return MergeTable(spark, f"{output}/counts", schema, ["token"], merge)


def read_noun_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the running counts from `count_nouns` as (token, n, first_tip_id)."""
    return _noun_table(spark, output).read()


def count_nouns(
    arriving_tips: DataFrame,
    listings: DataFrame,
    lexicon: DataFrame,
    output: str,
    state: str | None = STATE,
) -> StreamJob:
    """Incrementally update a state's noun vocabulary and counts from incoming tips."""
    pin_settings(listings.sparkSession, output, state=state)
    table = _noun_table(listings.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = arrivals.parse_tip_batch(batch_df)
        state_tips_df = tips_in_state(
            parsed_df, build_state_lookup(parsed_df, listings), state
        )
        counts_df = noun_counts(
            state_tips_df, lexicon, F.min("tip_id").alias("first_tip_id")
        )
        table.add(counts_df, batch_id)

    return StreamJob(arriving_tips, output, process_batch, read_noun_counts)


def _month_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "business_id string, month_start date, n_tips bigint, n_with_text bigint"
    keys = ["business_id", "month_start"]
    merge = aggregate_by(keys, n_tips=F.sum("n_tips"), n_with_text=F.sum("n_with_text"))
    return MergeTable(spark, f"{output}/counts", schema, keys, merge)


def read_monthly_tips(spark: SparkSession, output: str) -> DataFrame:
    """Return the running counts from `count_monthly_tips`."""
    return _month_table(spark, output).read()


def tip_deduplication_log(spark: SparkSession, output: str) -> DeduplicationLog:
    """Return the log of tips already counted by `count_monthly_tips`."""
    return DeduplicationLog(spark, f"{output}/seen", SEEN_TIPS_SCHEMA, ["tip_id"])


def count_monthly_tips(arriving_tips: DataFrame, output: str) -> StreamJob:
    """Count distinct tips per business and month, handling late and duplicate deliveries."""
    spark = arriving_tips.sparkSession
    table = _month_table(spark, output)
    dedup_log = tip_deduplication_log(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = arrivals.parse_tip_batch(batch_df).dropna(
            subset=["business_id", "posted_at"]
        )
        tips_df = valid_df.select(
            "tip_id",
            "business_id",
            F.trunc(F.col("posted_at").cast("date"), "month").alias("month_start"),
            (F.col("text") != "").alias("has_text"),
        )
        counts_df = (
            dedup_log.admit(tips_df, batch_id)
            .groupBy(*table.keys)
            .agg(
                F.count("*").alias("n_tips"),
                F.count_if("has_text").alias("n_with_text"),
            )
        )
        table.add(counts_df, batch_id)

    return StreamJob(arriving_tips, output, process_batch, read_monthly_tips)


def _vector_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "business_id string, n_before bigint, n_added bigint, total array<double>"
    vector_size = read_pinned_settings(spark, output)["tip_width"]
    merge = aggregate_by(
        ["business_id"],
        n_before=F.sum("n_before"),
        n_added=F.sum("n_added"),
        total=sum_vectors("total", vector_size),
    )
    return MergeTable(
        spark, f"{output}/business_vectors", schema, ["business_id"], merge
    )


def read_tip_vectors(spark: SparkSession, output: str) -> DataFrame:
    """Return the `update_tip_vectors` embeddings as (business_id, n_before, n_added, tip_vec)."""
    mean_vector = divide_vector("total", F.col("n_before") + F.col("n_added"))
    return (
        _vector_table(spark, output)
        .read()
        .withColumn("tip_vec", mean_vector)
        .drop("total")
    )


def update_tip_vectors(
    arriving_tip_lines: DataFrame,
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    tip_width: int = TIP_WIDTH,
) -> StreamJob:
    """Incrementally update each business's tip embedding without retraining.

    Token vectors are trained once on the stored tips and then frozen. Each business is stored as a
    vector sum and a count, so new tips can be added without rereading historical ones.
    """
    spark = listings.sparkSession

    def fit_embedding() -> Embedding:
        corpus = tip_vectors.build_corpus(tips_in_state(tips, listings, state), lexicon)
        return tip_vectors.learn_token_vectors(corpus.sentences, seed, tip_width)

    run = RunFolder(spark, output, state=state, seed=seed, tip_width=tip_width)
    embedding = run.model("tokens", fit_embedding, Embedding.load)

    def sum_business_vectors(tips_df: DataFrame, states_df: DataFrame) -> DataFrame:
        return tip_vectors.sum_tip_vectors(
            tips_in_state(tips_df, states_df, state), embedding
        )

    table = _vector_table(spark, output)
    if not table.exists():
        sums_df = sum_business_vectors(tips, listings)
        table.replace(
            sums_df.withColumns({"n_before": F.col("n"), "n_added": F.lit(0)})
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = quarantine.accepted(json_dumps.parse_tips(batch_df))
        sums_df = sum_business_vectors(valid_df, build_state_lookup(valid_df, listings))
        delta_df = sums_df.withColumns({"n_before": F.lit(0), "n_added": F.col("n")})
        table.add(delta_df, batch_id)

    return StreamJob(arriving_tip_lines, output, process_batch, read_tip_vectors)
