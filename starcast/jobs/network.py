"""Jobs that train and apply the neural network regressor and store its models and predictions."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import EXAMPLE_KEY, EXAMPLE_WIDTH, HOLDOUT_SIZE
from starcast.jobs.exports import write_split_files
from starcast.jobs.ingest import ingest_pairs
from starcast.jobs.run import JobResult, RunFolder, fingerprint, finish_job
from starcast.models.encoder import ListingEncoder
from starcast.models.network import Network, read_parameters
from starcast.models.network_scoring import predict
from starcast.models.network_training import (
    TrainingSettings,
    train_full_batch,
    train_minibatch,
)
from starcast.operators.examples import count_usable, filter_usable_examples, with_rmse
from starcast.operators.listings import filter_business
from starcast.operators.splits import TEST, TRAIN, holdout_split, is_test, is_train
from starcast.session import checkpoint
from starcast.sources import files, quarantine
from starcast.sources.csv_matrix import join_feature_label_lines, read_training_files
from starcast.sources.outputs import write_predictions, write_table

FULL_BATCH_UPDATES = 10


def _get_or_train_model(
    run: RunFolder,
    examples: DataFrame,
    key: str,
    width: int,
    settings: TrainingSettings,
) -> str:
    def train_and_save(path: str) -> None:
        network = train_minibatch(
            examples, key, width, f"{run.path}/progress", settings
        )
        network.save(run.spark, path)

    return run.stage("model", train_and_save)


def _train_from_lines(
    feature_lines: DataFrame,
    label_lines: DataFrame,
    output: str,
    width: int,
    settings: TrainingSettings,
) -> tuple[DataFrame, str]:
    """Join features to labels, fit the `train` subset, and return all lines and the model path."""
    spark = feature_lines.sparkSession
    input_fingerprint = fingerprint(feature_lines, label_lines)
    run = RunFolder(
        spark, output, inputs=input_fingerprint, width=width, **asdict(settings)
    )
    joined_df = join_feature_label_lines(feature_lines, label_lines, width)
    lines_path = run.stage(
        "lines", partial(quarantine.write_with_quarantine, joined_df)
    )
    lines_df = quarantine.read_with_quarantine(spark, lines_path, joined_df.schema)
    train_df = quarantine.accepted(lines_df).filter(is_train("subset"))
    return lines_df, _get_or_train_model(run, train_df, "line_no", width, settings)


def _score(network: Network, examples: DataFrame, key: str, output: str) -> DataFrame:
    """Return (key, label, prediction) and write the keys and predictions as headerless CSV."""
    scored_df = checkpoint(
        predict(network, examples).select(key, "label", "prediction")
    )
    write_fn = partial(write_predictions, scored_df.drop("label"), header=False)
    files.write_atomically(examples.sparkSession, f"{output}/predictions", write_fn)
    return scored_df


def train_network(
    feature_lines: DataFrame,
    label_lines: DataFrame,
    output: str,
    width: int = EXAMPLE_WIDTH,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Train on the `train` lines and save `<output>/model`. Resumes an interrupted run.

    Returns the saved parameters. The per-epoch loss is saved with them.
    """
    spark = feature_lines.sparkSession
    lines_df, model_path = _train_from_lines(
        feature_lines, label_lines, output, width, settings
    )
    return finish_job(
        read_parameters(spark, model_path),
        output,
        **quarantine.summarize_line_statuses(lines_df),
    )


def train_network_on_table(
    examples: DataFrame,
    output: str,
    key: str = EXAMPLE_KEY,
    width: int = EXAMPLE_WIDTH,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Train on all valid rows of a training table and save `<output>/model`. Restartable."""
    spark = examples.sparkSession
    run = RunFolder(
        spark, output, inputs=fingerprint(examples), width=width, **asdict(settings)
    )
    model_path = _get_or_train_model(
        run, filter_usable_examples(examples, width), key, width, settings
    )
    return finish_job(
        read_parameters(spark, model_path), output, **count_usable(examples, width)
    )


def validate_network(
    feature_lines: DataFrame, label_lines: DataFrame, model: str, output: str
) -> JobResult:
    """Score the `test` lines with a saved network and write the predictions."""
    spark = feature_lines.sparkSession
    network = Network.load(spark, model)
    files.require_absent(spark, output)
    lines_df, report = ingest_pairs(
        feature_lines.filter(is_test("subset")),
        label_lines.filter(is_test("subset")),
        f"{output}/lines",
        network.inputs,
    )
    scored_df = _score(network, quarantine.accepted(lines_df), "line_no", output)
    counts = {name: report[name] for name in ("n_left_out", "lines")}
    return finish_job(
        scored_df,
        output,
        n_predictions=report["lines"].get(quarantine.STATUS_OK, 0),
        **counts,
    )


def score_table(
    examples: DataFrame, model: str, output: str, key: str = EXAMPLE_KEY
) -> JobResult:
    """Score a feature table with a saved network. Invalid vectors get a null prediction."""
    spark = examples.sparkSession
    files.require_absent(spark, output)
    scored_df = predict(Network.load(spark, model), examples).select(key, "prediction")
    predictions_df = write_table(scored_df, output)
    n_rows, n_predictions = predictions_df.agg(
        F.count("*"), F.count("prediction")
    ).first()
    return finish_job(
        predictions_df,
        output,
        n_predictions=n_predictions,
        n_unusable=n_rows - n_predictions,
    )


def run_network_regression(
    feature_lines: DataFrame,
    label_lines: DataFrame,
    output: str,
    width: int = EXAMPLE_WIDTH,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Train on the `train` lines, then score the `test` lines with the saved model. Restartable."""
    spark = feature_lines.sparkSession
    lines_df, model_path = _train_from_lines(
        feature_lines, label_lines, output, width, settings
    )
    test_df = quarantine.accepted(lines_df).filter(is_test("subset"))
    scored_df = _score(Network.load(spark, model_path), test_df, "line_no", output)
    result_df, test_rmse = with_rmse(scored_df)
    return finish_job(
        result_df,
        output,
        **quarantine.summarize_line_statuses(lines_df),
        test_rmse=test_rmse,
    )


def listings_to_network_ratings(
    listings: DataFrame,
    output: str,
    holdout: int = HOLDOUT_SIZE,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Encode all states' listings to CSV, train a network, and score the test set. Restartable."""
    spark = listings.sparkSession
    key = "business_id"
    seed = settings.seed
    input_fingerprint = fingerprint(listings)
    run = RunFolder(
        spark, output, inputs=input_fingerprint, holdout=holdout, **asdict(settings)
    )
    businesses_df = filter_business(listings)
    encoder = run.model(
        "encoder", lambda: ListingEncoder.fit(businesses_df, seed), ListingEncoder.load
    )
    width = len(encoder.slot_keys)
    examples = run.table("examples", lambda: encoder.examples(businesses_df))
    split_df = holdout_split(examples, key, holdout, seed)
    csv_path = run.stage("csv", lambda path: write_split_files(split_df, path, key))
    train_df = read_training_files(spark, f"{csv_path}/{TRAIN}", width, key, "string")
    test_df = read_training_files(spark, f"{csv_path}/{TEST}", width, key, "string")
    network = Network.load(
        spark, _get_or_train_model(run, train_df, key, width, settings)
    )
    scored_df = _score(network, test_df, key, output).withColumn("split", F.lit(TEST))
    train_labels_df = split_df.filter(is_train()).select(key, "split", "label")
    result_df, test_rmse = with_rmse(
        train_labels_df.unionByName(scored_df, allowMissingColumns=True)
    )
    return finish_job(result_df, output, width=width, test_rmse=test_rmse)


def resume_training(
    examples: DataFrame, model: str, output: str, updates: int = FULL_BATCH_UPDATES
) -> JobResult:
    """Continue training a saved network with full-batch updates. Restartable.

    Returns the parameters as saved in `<output>/model`, and reports the loss before each update.
    """
    spark = examples.sparkSession
    initial_network = Network.load(spark, model)
    run = RunFolder(
        spark, output, inputs=fingerprint(examples), model=model, updates=updates
    )
    valid_df = filter_usable_examples(examples, initial_network.inputs)
    train_fn = partial(
        train_full_batch, initial_network, valid_df, f"{output}/progress", updates
    )
    network = run.model("model", train_fn, Network.load)
    losses = network.losses[initial_network.epochs :]
    return finish_job(read_parameters(spark, f"{output}/model"), output, losses=losses)
