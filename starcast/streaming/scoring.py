"""Streaming job that scores incoming CSV feature lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.run import RunFolder
from starcast.models.network import Network
from starcast.models.network_scoring import predict
from starcast.sources import csv_matrix, quarantine
from starcast.sources.outputs import read_or_empty
from starcast.streaming.job import StreamJob, append_batch

SCORED_LINES_SCHEMA = "line_no bigint, subset string, prediction double, status string"


def read_scored_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the predictions written by `score_feature_lines`."""
    return quarantine.accepted(
        read_or_empty(spark, f"{output}/predictions", SCORED_LINES_SCHEMA)
    )


def score_feature_lines(
    arriving_feature_lines: DataFrame, model: str, output: str
) -> StreamJob:
    """Append a saved network's prediction for each valid CSV line and quarantine invalid lines.

    The first run snapshots the network, so an output never mixes predictions from two models.
    """
    spark = arriving_feature_lines.sparkSession
    run = RunFolder(spark, output, model=model)
    network = run.model("model", lambda: Network.load(spark, model), Network.load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(
            network, csv_matrix.parse_matrix(batch_df, network.inputs)
        ).drop("features")
        write = partial(quarantine.write_with_quarantine, scored_df)
        append_batch(spark, f"{output}/predictions", batch_id, write)

    return StreamJob(arriving_feature_lines, output, process_batch, read_scored_lines)
