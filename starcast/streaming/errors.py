"""Track a network's prediction error over separate feature and label streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.run import RunFolder
from starcast.models.network import Network
from starcast.models.network_scoring import predict
from starcast.operators.joins import lookup_join
from starcast.session import checkpoint
from starcast.sources import csv_matrix, quarantine
from starcast.sources.merge_table import MergeTable, aggregate_by
from starcast.streaming.job import (
    StreamJob,
    append_batch,
    multiplex_streams,
    demultiplex_batch,
)

MERGE_KEYS = ["line_no", "subset"]


def _line_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "line_no bigint, subset string, label double, prediction double"
    merge = aggregate_by(
        MERGE_KEYS, label=F.max("label"), prediction=F.max("prediction")
    )
    return MergeTable(spark, f"{output}/lines", schema, MERGE_KEYS, merge)


def _error_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "subset string, n bigint, squares double"
    merge = aggregate_by(["subset"], n=F.sum("n"), squares=F.sum("squares"))
    return MergeTable(spark, f"{output}/errors", schema, ["subset"], merge)


def read_subset_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return the RMSE of the prediction-label pairs matched so far as (subset, subset_rmse)."""
    rmse = F.sqrt(F.col("squares") / F.col("n")).alias("subset_rmse")
    return _error_table(spark, output).read().select("subset", rmse)


def read_tracked_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return all valid lines processed so far, matched or unmatched, with their subset's RMSE."""
    lines = _line_table(spark, output).read()
    errors = read_subset_errors(spark, output)
    return lookup_join(lines, errors, "subset", "left").select(
        *lines.columns, "subset_rmse"
    )


def track_prediction_error(
    arriving_feature_lines: DataFrame,
    arriving_label_lines: DataFrame,
    model: str,
    output: str,
) -> StreamJob:
    """Build a job that scores feature lines, matches them to labels and tracks RMSE per subset.

    Either side may arrive first; unmatched lines are retained indefinitely. A pair is added to its
    subset's sum of squared errors in the batch that completes it. The first run saves a copy of
    the network.
    """
    spark = arriving_feature_lines.sparkSession
    run = RunFolder(spark, output, model=model)
    network = run.model("model", lambda: Network.load(spark, model), Network.load)
    line_table = _line_table(spark, output)
    error_table = _error_table(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        features = csv_matrix.parse_matrix(
            demultiplex_batch(batch, batch_id, "features"), network.inputs
        )
        labels = csv_matrix.parse_matrix(
            demultiplex_batch(batch, batch_id, "labels"), 1
        )
        scored = predict(network, features).withColumn("source", F.lit("features"))
        labeled = labels.withColumns(
            {"label": F.col("features")[0], "source": F.lit("labels")}
        )
        parsed = checkpoint(
            scored.unionByName(labeled, allowMissingColumns=True).drop("features")
        )
        rejected = quarantine.quarantined(parsed, "source", *MERGE_KEYS)
        append_batch(spark, f"{output}/quarantine", batch_id, rejected.write.parquet)

        incoming = checkpoint(line_table.merge(quarantine.accepted(parsed)))
        pairs = line_table.merge(
            line_table.rows_for(incoming.select(MERGE_KEYS)).union(incoming)
        )
        sq_error = F.pow(F.col("prediction") - F.col("label"), 2)
        matched = pairs.filter(F.isnotnull(sq_error)).withColumns(
            {"n": F.lit(1), "squares": sq_error}
        )
        error_table.add(error_table.merge(matched), batch_id)
        line_table.add(incoming, batch_id)

    multiplexed = multiplex_streams(
        features=arriving_feature_lines, labels=arriving_label_lines
    )
    return StreamJob(multiplexed, output, process_batch, read_tracked_lines)
